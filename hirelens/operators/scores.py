"""Does the scorer track hiring?  Scores against each pair's real best status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

# Parts that scores are ordered in.
SCORE_RANGES = 128


def scored_pairs(latest: DataFrame, best: DataFrame) -> DataFrame:
    """Pairs with a usable top score (not null, not NaN) and a known best status."""
    usable = latest.where(F.col("top_score").isNotNull() & ~F.isnan("top_score")) \
                   .select("person_id", "job_id", "top_score")
    return usable.join(best.select("person_id", "job_id", "submission_type", "status_rank"),
                       ["person_id", "job_id"])


def score_by_outcome(pairs: DataFrame) -> DataFrame:
    """Score summary per best status; the median is the lower median."""
    s = F.col("top_score")
    return (pairs.groupBy("submission_type")
            .agg(F.min("status_rank").alias("status_rank"),
                 F.count(F.lit(1)).alias("n_pairs"), F.avg(s).alias("mean_score"),
                 F.min(s).alias("min_score"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY top_score)").alias("median_score"),
                 F.max(s).alias("max_score")))


def score_range(scores: DataFrame, column: str = "top_score") -> Column:
    """The number of the range that a score falls in, for ``SCORE_RANGES`` ranges of about as many rows."""
    cuts = scores.agg(F.percentile_approx(column, [i / SCORE_RANGES for i in range(1, SCORE_RANGES)], 10_000)).first()[0]
    return sum(((F.col(column) >= cut).cast("int") for cut in sorted(set(cuts or []))), F.lit(0))


def auc_by_group(counts: DataFrame, group: list[str]) -> DataFrame:
    """AUC from per-score positive and negative counts, ties counting one half.

    Scores are split at ``SCORE_RANGES`` quantiles.  Negatives below a score are
    those of lower ranges, added up per range, and those below it in its own, so
    no task orders all scores of a group.
    """
    ranged = counts.withColumn("_range", score_range(counts))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.groupBy(*group, "_range").agg(F.sum("_neg").alias("_n")).select(
        *group, "_range", F.coalesce(F.sum("_n").over(earlier(group, "_range")), F.lit(0)).alias("_neg_lower"))
    inside = ranged.withColumn("_neg_inside", F.coalesce(
        F.sum("_neg").over(earlier([*group, "_range"], "top_score")), F.lit(0)))
    below = inside.join(lower, [*group, "_range"])
    wins = F.col("_pos").cast("double") * (F.col("_neg_lower") + F.col("_neg_inside") + F.col("_neg") * F.lit(0.5))
    agg = below.groupBy(*group).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                                    F.sum(wins).alias("_wins"))
    return agg.select(*group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def score_hire_auc(pairs: DataFrame) -> DataFrame:
    """Per job, and overall with a null job, how well scores rank hired above the rest.

    Pairs are counted per job and score once, in a checkpoint; all else follows from these counts.
    """
    checkpoint_root(pairs.sparkSession)
    hired = F.coalesce(F.col("submission_type") == "hired", F.lit(False))
    per_job = pairs.groupBy("job_id", "top_score").agg(
        F.count(F.when(hired, True)).alias("_pos"), F.count(F.when(~hired, True)).alias("_neg")).checkpoint()
    overall = per_job.groupBy("top_score").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    counts = per_job.withColumn("_all", F.lit(False)).unionByName(
        overall.withColumn("_all", F.lit(True)).withColumn("job_id", F.lit(0).cast("bigint")))
    return auc_by_group(counts, ["_all", "job_id"]).select(
        F.when(~F.col("_all"), F.col("job_id")).alias("job_id"), "n_pos", "n_neg", "auc")


def score_calibration(pairs: DataFrame, bands: int = 10) -> DataFrame:
    """Hire rate per equal-width score band; every band has a row."""
    spark = pairs.sparkSession
    band = F.least(F.greatest(F.floor(F.col("top_score") / 10), F.lit(0)), F.lit(bands - 1)).cast("int")
    agg = (pairs.groupBy(band.alias("band"))
           .agg(F.count(F.lit(1)).alias("n_pairs"),
                F.count(F.when(F.col("submission_type") == "hired", True)).alias("n_hired"),
                F.avg("top_score").alias("mean_score")))
    all_bands = spark.range(bands).select(F.col("id").cast("int").alias("band"))
    out = all_bands.join(agg, "band", "left")
    n = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint")
    return out.select("band", n.alias("n_pairs"),
                      F.coalesce(F.col("n_hired"), F.lit(0)).cast("bigint").alias("n_hired"),
                      F.when(n > 0, F.col("n_hired") / n).alias("hire_rate"), "mean_score")


def top_candidates_per_job(latest: DataFrame, best: DataFrame, k: int = 5) -> DataFrame:
    """Per job the ``k`` best-scored candidates (ties to the smaller person id).

    The rank filter becomes a per-partition group limit before the shuffle, so
    a job with many scored pairs sends only ``k`` rows per task.
    """
    usable = latest.where(F.col("top_score").isNotNull() & ~F.isnan("top_score")) \
                   .select("person_id", "job_id", "top_score")
    w = Window.partitionBy("job_id").orderBy(F.col("top_score").desc(), F.col("person_id"))
    top = usable.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    statuses = best.select("person_id", "job_id", F.col("submission_type").alias("best_status"))
    return (top.join(statuses, ["person_id", "job_id"], "left")
               .select("job_id", F.col("rank").cast("int"), "person_id", "top_score", "best_status"))
