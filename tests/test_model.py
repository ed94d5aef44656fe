"""The hire-likelihood model: held-out ranking quality on made-up pairs, and coverage on the tables."""

import random

from pyspark.sql import functions as F

from hirelens.operators.cvs import cv_job_skill_overlap
from hirelens.operators.model import hire_likelihood
from hirelens.plans import reports


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_ranking_on_made_up_pairs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):  # made-up pairs whose hiring follows the score, with noise and missing values
        score = rng.random()
        hired = 1.0 if rng.random() < 0.05 + 0.6 * score ** 3 else 0.0
        rows.append((i, i % 40, hired, score if i % 17 else None, 1.0 if i % 17 else 0.0,
                     float(1 + i % 3), float(i % 2), rng.random() * 8, rng.random(), float(i % 6),
                     float(i % 10) if i % 4 else None, 1.0 if i % 4 else 0.0, i % 5 == 0))
    features = spark.createDataFrame(rows, "person_id long, job_id long, label double, top_score double, "
                                           "has_score double, n_calls double, cv_ok double, cv_log_len double, "
                                           "skill_overlap double, n_skills double, min_years double, "
                                           "has_min_years double, is_test boolean")
    scored = hire_likelihood(features).where(F.col("split") == "test").collect()
    assert len(scored) == 600
    assert _auc([(r.p_hire, r.label) for r in scored]) > 0.75


def test_every_cohort_pair_gets_a_probability(spark, sf001):
    out = reports.hire_likelihood_model(spark, sf001)
    cohort = reports.cohort_keys(spark, sf001).select("person_id", "job_id")
    assert out.count() == cohort.count()
    assert out.select("person_id", "job_id").exceptAll(cohort).count() == 0
    bad = out.where(F.col("p_hire").isNull() | (F.col("p_hire") < 0) | (F.col("p_hire") > 1)).count()
    assert bad == 0


def test_cv_texts_are_not_shuffled_for_every_pair(spark):
    text = spark.range(1).selectExpr("'http://a' AS cv_url", "'I know JAVA' AS _text", "false AS _failed")
    pairs = spark.createDataFrame([(1, 1, "http://a"), (2, 1, "http://b"), (3, 2, "http://a")], "person_id long, job_id long, cv_url string")
    skills = spark.createDataFrame([(1, ["java", "sql"])], "job_id long, skills array<string>")
    found = cv_job_skill_overlap(pairs, text, skills)
    assert "cvtext" not in found.columns
    assert {tuple(r)[:1] + tuple(r)[3:] for r in found.collect()} == {
        (1, "ok", 11, 2, 1, 0.5), (2, "not_fetched", None, None, None, None), (3, "ok", 11, 0, 0, None)}
