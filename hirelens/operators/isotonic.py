"""Which chance of being hired a score stands for: isotonic regression over ranges of scores.

Among all functions that never fall as the score rises, the fit is nearest to
the outcomes in least squares.  It is found by pooling: neighbouring scores whose
hire rates fall are merged until none do, and the order of merging makes no
difference.  So each range of scores is pooled on its own, and then the pools of
all ranges with each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.scores import score_range


def pool(counts: list[int], hired: list[int]) -> list[tuple[int, int, int]]:
    """Merge neighbours whose rates fall: ``(members, count, hired)`` of each pool, in order.

    Rates are compared as whole numbers, so no rounding decides.
    """
    pools = []
    for n, h in zip(counts, hired):
        members = 1
        while pools and pools[-1][2] * n >= h * pools[-1][1]:
            more, before, won = pools.pop()
            members, n, h = members + more, n + before, h + won
        pools.append((members, n, h))
    return pools


def hire_probability(scores: DataFrame) -> DataFrame:
    """Add ``probability`` to rows of ``score, n_pairs, n_hired``, one for each score.

    A task holds the scores of one range; the last one holds the pools of all
    ranges.  Their rates rise and are fractions whose denominators add up to the
    number of pairs in a range, so n pairs make in the order of n^(2/3) pools.
    """
    pooled = "score double, n_pairs long, n_hired long, range int, pool int"

    def pool_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        pools = pool(rows["n_pairs"].tolist(), rows["n_hired"].tolist())
        return rows.assign(pool=[i for i, (members, *_) in enumerate(pools) for _ in range(members)])

    def pool_pools(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["range", "pool"])
        pools = pool(rows["n_pairs"].tolist(), rows["n_hired"].tolist())
        rates = [hired / n for members, n, hired in pools for _ in range(members)]
        return rows[["range", "pool"]].assign(probability=rates)

    ranged = scores.withColumn("range", score_range(scores, "score"))
    local = ranged.groupBy("range").applyInPandas(pool_range, pooled)
    pools = local.groupBy("range", "pool").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("n_hired").alias("n_hired"))
    rates = pools.groupBy().applyInPandas(pool_pools, "range int, pool int, probability double")
    return local.join(rates, ["range", "pool"]).select("score", "n_pairs", "n_hired", "probability")


def score_to_hire_probability(pairs: DataFrame) -> DataFrame:
    """For each score: its pairs, those hired, and the fitted chance of being hired."""
    hired = F.count(F.when(F.col("submission_type") == "hired", True))
    return hire_probability(pairs.groupBy(F.col("top_score").alias("score")).agg(
        F.count(F.lit(1)).alias("n_pairs"), hired.alias("n_hired")))
