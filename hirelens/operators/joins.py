"""Joins on keys that may hold a large part of all rows, without one task getting all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more than this part of all rows is split; so there are fewer such keys than its inverse.
LARGEST_PART = 1 / 1000


def share_out(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> tuple[DataFrame, DataFrame]:
    """Give both sides a column ``_share``, so that ``key`` and ``_share`` match where the key does.

    The rows of a crowded key are dealt into shares by their column
    ``spread_by``, and each share gets its own copy of the key's rows in
    ``table``.  All copies together number under two for every ``LARGEST_PART``.
    ``rows`` is read twice, so it should be a stored table.
    """
    most = max(1.0, rows.count() * LARGEST_PART)
    crowded = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(
        key, F.ceil(F.col("_n") / most).cast("int").alias("_shares"))
    share = F.pmod(F.xxhash64(spread_by), F.coalesce("_shares", F.lit(1))).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))
    # Broadcasts a key and a number for each crowded key, of which there are under 1 / LARGEST_PART.
    return (rows.join(F.broadcast(crowded), key, "left").withColumn("_share", share).drop("_shares"),
            table.join(F.broadcast(crowded), key, "left").withColumn("_share", shares).drop("_shares"))


def spread_join(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``, sharing out crowded keys; ``how`` is ``inner`` or ``left``."""
    dealt, copied = share_out(rows, table, key, spread_by)
    return dealt.join(copied, [key, "_share"], how).drop("_share")


def as_of_join(rows: DataFrame, events: DataFrame, key: str, at: str, order: list[Column], spread_by: str) -> DataFrame:
    """Add to each row the latest event of its key up to the time ``at``, and the latest of all.

    ``order`` sorts events by their time, then among equal times.  They come
    as the structs ``before`` and ``newest``, null where there is none; an event
    at the very time counts as before it.  Rows and events are sorted together
    once, so no row is compared with every event.  Every row is kept; one without
    a key or a time finds no event before it.
    """
    dealt, copied = share_out(rows, events, key, spread_by)
    event = F.struct(*[c for c in events.columns if c != key])
    time, *ties = order
    marked = copied.select(key, "_share", time.alias("_time"), F.struct(*ties).alias("_tie"), event.alias("_event"))
    asked = dealt.select(key, "_share", F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row"))
    together = marked.unionByName(asked, allowMissingColumns=True)
    # At equal times events come first.
    in_time = Window.partitionBy(key, "_share").orderBy("_time", F.col("_row").isNotNull(), "_tie")
    latest = lambda frame: F.last("_event", ignorenulls=True).over(frame)
    ever = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col(key).isNotNull()
    found = together.select("_row", F.when(known & F.col("_time").isNotNull(), latest(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("before"),
        F.when(known, latest(ever)).alias("newest"))
    return found.where("_row is not null").select("_row.*", "before", "newest")
