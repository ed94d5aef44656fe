"""Draws of cohort pairs to validate the scorer on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.ordering import with_group_seq


def balanced_validation_set(cohort: DataFrame, history: DataFrame, seed: int = 0) -> DataFrame:
    """As many hired as rejected pairs of every job, so that knowing which jobs hire does not help a scorer.

    A pair counts as rejected if it never got hired and ``reject`` is its latest status.
    All pairs of a job's rarer kind are in; those of the other kind are drawn by a hash
    of ``seed`` and their ids, whatever the order of rows.  ``weight`` is the number of
    pairs that a drawn one stands for.
    """
    pair = ["person_id", "job_id"]
    known = cohort.select(*pair, "submission_type").join(history.select(*pair, "latest_status"), pair)
    kind = F.when(F.col("submission_type") == "hired", "hired").when(F.col("latest_status") == "reject", "rejected")
    pairs = known.select(*pair, kind.alias("outcome")).where("outcome is not null")
    drawn = with_group_seq(pairs, ["job_id", "outcome"], [F.xxhash64(F.lit(seed), *pair), F.col("person_id")])
    sizes = drawn.groupBy("job_id").agg(F.count_if(F.col("outcome") == "hired").alias("_hired"),
                                        F.count_if(F.col("outcome") == "rejected").alias("_rejected"))
    each = F.least("_hired", "_rejected")
    own = F.when(F.col("outcome") == "hired", F.col("_hired")).otherwise(F.col("_rejected"))
    return drawn.join(sizes, "job_id").where(F.col("seq") <= each).select(*pair, "outcome", (own / each).alias("weight"))
