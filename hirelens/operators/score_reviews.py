"""Reviews of the scorer: drift over time, repeatability, misjudged hires and telling sub-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.time import utc_month
from hirelens.operators.replies import classified, explode_match_scores, reply_scores
from hirelens.operators.scores import auc_by_group
from hirelens.session import checkpoint_root

PAIR = ["person_id", "job_id"]
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def score_drift_by_month(replies: DataFrame, best: DataFrame) -> DataFrame:
    """Mean score and hire rate per month of request, with and without the mix of jobs.

    Each pair counts once a month, by its latest reply.  ``adjusted_score``
    compares every score with its job's mean over all months, so a month of
    easier jobs does not look like drift.
    """
    checkpoint_root(replies.sparkSession)
    latest = reply_scores(replies).groupBy(*PAIR, utc_month(F.col("requested_at")).alias("month")).agg(
        F.max_by("top_score", F.struct("requested_at", "reply_id")).alias("score")).where(finite(F.col("score")))
    scorings = latest.join(best.select(*PAIR, "submission_type"), PAIR).checkpoint()
    overall = scorings.agg(F.avg("score")).first()[0]
    per_job = scorings.groupBy("job_id").agg(F.avg("score").alias("job_mean"))
    hired = F.coalesce(F.col("submission_type") == "hired", F.lit(False)).cast("int")
    return scorings.join(per_job, "job_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("score").alias("mean_score"),
        (F.avg(F.col("score") - F.col("job_mean")) + F.lit(overall).cast("double")).alias("adjusted_score"),
        F.avg(hired).alias("hire_rate"))


def score_repeatability(replies: DataFrame) -> DataFrame:
    """How far the scores of pairs called more than once differ, beside the consistency claimed."""
    usable = F.filter("results", lambda r: r.score.isNotNull() & ~F.isnan(r.score))
    top = F.array_max(F.transform(usable, lambda r: r.score))
    holder = F.get(F.filter(usable, lambda r: r.score == F.col("score")), F.lit(0)).getField("consistency")
    scored = classified(replies).where("outcome = 'ok'").withColumn("score", top).where(finite(F.col("score")))
    stated = scored.withColumn("stated", holder)
    pairs = stated.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_scores"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.avg(F.when(finite(F.col("stated")), F.col("stated"))).alias("stated_consistency")).where("n_scores > 1")
    return pairs.select(*PAIR, "n_scores", "min_score", "max_score",
                        (F.col("max_score") - F.col("min_score")).alias("spread"), "stated_consistency")


def hires_ranked_below_rejects(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Hired candidates whom a rejected one of the same job outscored.

    ``pairs`` are scored pairs with their best status, ``history`` gives each
    pair's latest status.  Rejections are counted per job and score first, so a
    job with a tenth of all pairs is ranked by its scores, not its pairs.
    """
    hired = F.coalesce(F.col("submission_type") == "hired", F.lit(False))
    rejected = pairs.where(~hired).join(history.where("latest_status = 'reject'").select(*PAIR), PAIR)
    counts = pairs.where(hired).select("job_id", "top_score", F.lit(0).alias("n")).union(
        rejected.select("job_id", "top_score", F.lit(1))).groupBy("job_id", "top_score").agg(F.sum("n").alias("n"))
    job = Window.partitionBy("job_id")
    higher = job.orderBy(F.desc("top_score")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("job_id", "top_score", F.sum("n").over(job).alias("n_rejects"),
                           F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_above")).where("n_above > 0")
    return pairs.where(hired).join(ranked, ["job_id", "top_score"]).select(
        *PAIR, "top_score", "n_rejects", "n_above", (F.col("n_above") / F.col("n_rejects")).alias("share_above"))


def subscore_hire_separation(replies: DataFrame, latest: DataFrame, best: DataFrame) -> DataFrame:
    """For each member of the detailed scoring, how well its value tells hired from other pairs.

    Pairs are counted per member and value once, in a checkpoint; all else follows from these counts.
    """
    checkpoint_root(replies.sparkSession)
    first = explode_match_scores(replies).where("pos = 0").select("reply_id", "detailed_scoring")
    members = latest.select(*PAIR, "reply_id").join(first, "reply_id").join(
        best.select(*PAIR, "submission_type"), PAIR).select(
        F.coalesce(F.col("submission_type") == "hired", F.lit(False)).alias("hired"),
        F.explode(F.from_json("detailed_scoring", "map<string,string>")).alias("category", "text"))
    value = F.when(F.col("text").rlike(_DECIMAL), F.col("text").try_cast("double"))
    values = members.select("category", "hired", value.alias("top_score")).where(finite(F.col("top_score")))
    count = lambda kind: F.count(F.when(kind, True))
    counts = values.groupBy("category", "top_score").agg(
        count(F.col("hired")).alias("_pos"), count(~F.col("hired")).alias("_neg")).checkpoint()
    mean = lambda n: F.try_divide(F.sum(F.col("top_score") * F.col(n)), F.sum(n))
    means = counts.groupBy("category").agg(mean("_pos").alias("mean_hired"), mean("_neg").alias("mean_other"))
    return auc_by_group(counts, ["category"]).join(means, "category").select(
        "category", F.col("n_pos").alias("n_hired"), F.col("n_neg").alias("n_other"), "mean_hired", "mean_other", "auc")
