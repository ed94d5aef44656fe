"""A hire-likelihood model from job, CV and score features, to compare with the scorer.

Logistic regression in Spark ML, trained on a deterministic hash split of the
cohort pairs; the label is whether the pair's best status is 'hired'.  No
feature is derived from the pair's own statuses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["top_score", "has_score", "n_calls", "cv_ok", "cv_log_len", "skill_overlap",
            "n_skills", "min_years", "has_min_years"]
TEST_SHARE_BUCKETS = 5


def pair_features(overlap: DataFrame, latest: DataFrame, min_years: DataFrame, best: DataFrame) -> DataFrame:
    """One row per cohort pair with numeric features and the hired label; ``overlap`` is of ``cvs.cv_job_skill_overlap``."""
    pair = ["person_id", "job_id"]
    scores = latest.select(*pair, F.when(~F.isnan("top_score"), F.col("top_score")).alias("top_score"),
                           "n_calls")
    cv = overlap.select(*pair, (F.col("cv_status") == "ok").cast("double").alias("cv_ok"),
                        F.log1p(F.coalesce("cv_length", F.lit(0))).alias("cv_log_len"),
                        F.col("overlap").alias("skill_overlap"), "n_skills")
    years = min_years.select(F.col("id").alias("job_id"), "min_years")
    label = best.select(*pair, (F.col("submission_type") == "hired").cast("double").alias("label"))
    df = cv.join(scores, pair, "left").join(label, pair, "left").join(years, "job_id", "left")
    return df.select(
        *pair, F.coalesce("label", F.lit(0.0)).alias("label"),
        F.col("top_score").cast("double"), F.col("top_score").isNotNull().cast("double").alias("has_score"),
        F.coalesce("n_calls", F.lit(0)).cast("double").alias("n_calls"), "cv_ok", "cv_log_len",
        F.col("skill_overlap").cast("double"), F.coalesce("n_skills", F.lit(0)).cast("double").alias("n_skills"),
        F.col("min_years").cast("double"), F.col("min_years").isNotNull().cast("double").alias("has_min_years"),
        (F.pmod(F.xxhash64(*pair), F.lit(TEST_SHARE_BUCKETS)) == 0).alias("is_test"))


def hire_likelihood(features: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Fit on the training pairs and score every pair; returns ``p_hire`` per pair."""
    imputer = Imputer(inputCols=["top_score", "skill_overlap", "min_years"],
                      outputCols=["top_score_i", "skill_overlap_i", "min_years_i"], strategy="mean")
    cols = [c + "_i" if c in ("top_score", "skill_overlap", "min_years") else c for c in FEATURES]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    model = Pipeline(stages=[imputer, assembler, scaler, lr]).fit(features.where(~F.col("is_test")))
    scored = model.transform(features)
    return scored.select("person_id", "job_id", "label", "top_score",
                         vector_to_array("probability")[1].alias("p_hire"),
                         F.when(F.col("is_test"), "test").otherwise("train").alias("split"))
