"""Balanced draws of hired and rejected pairs."""

from collections import Counter

from pyspark.sql import functions as F

from hirelens.operators.validation_sets import balanced_validation_set
from hirelens.plans import reports


def tables(spark):
    # Made-up jobs: 1 has 3 hires and 40 rejects, 2 more hires than rejects, 3 no reject, 4 only open pairs.
    kinds = {1: ["hired"] * 3 + ["reject"] * 40, 2: ["hired"] * 5 + ["reject"] * 2 + ["offer"] * 3, 3: ["hired"], 4: ["offer"] * 3}
    rows = [(p, job, "hired" if kind == "hired" else "applicant", "reject" if kind == "hired" and p % 2 else kind)
            for job, all_kinds in kinds.items() for p, kind in enumerate(all_kinds)]
    both = spark.createDataFrame(rows, "person_id long, job_id long, submission_type string, latest_status string")
    return both.drop("latest_status"), both.drop("submission_type")


def test_sizes_weights_and_seeds(spark):
    cohort, history = tables(spark)
    rows = balanced_validation_set(cohort, history).collect()
    assert Counter((r.job_id, r.outcome, round(r.weight, 6)) for r in rows) == {
        (1, "hired", 1): 3, (1, "rejected", round(40 / 3, 6)): 3, (2, "hired", 2.5): 2, (2, "rejected", 1): 2}
    again = balanced_validation_set(cohort.orderBy(F.desc("person_id")).repartition(5), history)
    assert sorted(again.collect()) == sorted(rows)
    drawn = Counter(r.person_id for seed in range(12) for r in balanced_validation_set(cohort, history, seed).where(
        "job_id = 1 and outcome = 'rejected'").collect())
    assert len(drawn) > 15 and max(drawn.values()) < 8


def test_weights_add_up_to_all_pairs_of_jobs_with_both_kinds(spark, sf001):
    drawn = reports.balanced_validation_set(spark, sf001).checkpoint()
    hired = reports.cohort_keys(spark, sf001).where("submission_type = 'hired'").join(
        drawn.select("job_id").distinct(), "job_id", "left_semi").count()
    assert abs(drawn.where("outcome = 'hired'").agg(F.sum("weight")).first()[0] - hired) < 1e-6
