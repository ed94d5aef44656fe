"""Dense 1-based sequence numbers in a global order, without a single-partition window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

_LOCAL_BITS = 33


def with_order_seq(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` numbering rows from 1 in ``order``.

    The rows are range-partitioned and sorted, tagged with their position inside
    their partition, and stored as a checkpoint so the tags stay fixed.  Per
    partition counts (one row per partition, hence broadcast-safe) give each
    partition its offset.  No step moves all rows into one task.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), part == F.col("_p"))
                  .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
                  .drop("_mid", "_p", "_off"))


def with_group_seq(df: DataFrame, group: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` numbering the rows of each group from 1 in ``order``; null is a group like any other.

    Rows are numbered in one global order, from which each group's first number
    is taken off, so no task orders all rows of a large group.
    """
    numbered = with_order_seq(df, [*map(F.col, group), *order], "_seq")
    first = numbered.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.min("_seq").alias("_first"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return numbered.join(first, same).select(*df.columns, (F.col("_seq") - F.col("_first") + 1).alias(name))


def first_k(df: DataFrame, order: list[Column], k: int, name: str = "seq") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    Each partition keeps its own top k before the merge, so only k rows per
    partition travel; numbering then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
