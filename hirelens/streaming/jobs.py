"""Continuous versions of the per-pair, cohort and count jobs.

Sources are folders of Parquet files that grow as loads land.  Every job keeps
its progress and state in a checkpoint folder, so a restart resumes without
losing or double-counting events:

* de-duplication by submission id is streaming state, so a replay arriving in
  a later batch is dropped;
* aggregates run in update mode and each micro-batch upserts the changed
  rows, whose values are totals, into a stored table; replaying an epoch
  rewrites the same values;
* the clean event table is a file sink, which commits each batch exactly once.

Exact de-duplication keeps every seen id in state (RocksDB keeps it off-heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.status import best_status_key, is_technical, status_rank
from hirelens.functions.time import utc_date, utc_hour
from hirelens.operators.cohort import COHORT_ORDER, keyed_submissions
from hirelens.operators.ordering import first_k
from hirelens.operators.replies import classified
from hirelens.operators.submissions import is_late
from hirelens.schemas import MATCH_REPLIES, SUBMISSIONS
from hirelens.sources import stored

# Keys of the tables that the jobs keep current.
PAIR = ["person_id", "job_id"]
DAY_STATUS = ["day", "submission_type"]
OUTCOME_HOUR = ["hour", "outcome"]


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def submission_stream(spark, path, max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, path, SUBMISSIONS, max_files_per_trigger)


def reply_stream(spark, path, max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, path, MATCH_REPLIES, max_files_per_trigger)


def distinct_event_stream(events: DataFrame) -> DataFrame:
    """Each submission id once, across batches and restarts."""
    return events.dropDuplicates(["submission_id"])


def _upsert_sink(updates: DataFrame, table_path: str, keys: list[str], checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        stored.replace_rows(batch.sparkSession, table_path, batch, keys)

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The current rows of a table that a job below keeps current."""
    return stored.read_stored(spark, table_path, stored.newest_rows(keys))


def best_status_updates(events: DataFrame, ranks: dict | None = None) -> DataFrame:
    """Running best status per pair, with distinct events counted."""
    distinct = keyed_submissions(distinct_event_stream(events))
    typ = F.col("submission_type")
    agg = distinct.groupBy(*PAIR).agg(F.min(best_status_key(typ, status_rank(typ, ranks))).alias("_b"),
                                      F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*PAIR, F.col("_b.status").alias("submission_type"),
                      F.col("_b.rank").alias("status_rank"), F.col("n_rows").cast("bigint"))


def run_best_status(events: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep each pair's best status current in the table at ``table_path``."""
    return _upsert_sink(best_status_updates(events), table_path, PAIR, checkpoint, available_now)


def cohort_updates(events: DataFrame, jobs: DataFrame, people: DataFrame,
                   ranks: dict | None = None) -> DataFrame:
    """Running cohort: events of technical jobs and people with a CV, best status per pair.

    The static sides are reduced to keys and titles and joined to each batch
    before aggregation, so only eligible events reach the state.
    """
    tech = jobs.where(is_technical(F.col("name"))).select(
        F.col("id").alias("job_id"), F.col("name").alias("job_name"))
    with_cv = people.where(F.col("cv_url").isNotNull() & (F.col("cv_url") != "")) \
                    .select(F.col("id").alias("person_id"))
    eligible = keyed_submissions(events).join(tech, "job_id").join(with_cv, "person_id")
    typ = F.col("submission_type")
    agg = eligible.groupBy(*PAIR, "job_name").agg(
        F.min(best_status_key(typ, status_rank(typ, ranks))).alias("_b"))
    return agg.select(*PAIR, "job_name", F.col("_b.status").alias("submission_type"),
                      F.col("_b.rank").alias("status_rank"))


def run_cohort(events: DataFrame, jobs: DataFrame, people: DataFrame, table_path: str,
               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the eligible cohort current in the table at ``table_path``."""
    return _upsert_sink(cohort_updates(events, jobs, people), table_path, PAIR, checkpoint,
                        available_now)


def better_list(current: DataFrame | None, changed: DataFrame, k: int) -> DataFrame:
    """The first ``k`` pairs of a list and of newly changed pairs, each with its better status.

    A pair's status only ever improves.  So one that left the list stays behind ``k``
    others until it changes itself, and no pair outside the list needs to be looked at again.
    """
    order = [F.col(c) for c in COHORT_ORDER]
    first = changed.orderBy(*order).limit(k)
    both = first if current is None else first.unionByName(current.drop("seq"))
    best = F.min_by(F.struct("submission_type", "status_rank"), best_status_key(F.col("submission_type"), F.col("status_rank")))
    pairs = both.groupBy(*PAIR, "job_name").agg(best.alias("_b")).select(*PAIR, "job_name", "_b.*")
    return first_k(pairs, order, k).select("seq", *PAIR, "job_name", "submission_type", "status_rank")


def run_top_k_cohort(events: DataFrame, jobs: DataFrame, people: DataFrame, table_path: str, checkpoint: str,
                     k: int = 100, ranks: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the ``k`` cohort pairs that got furthest current in the table at ``table_path``.

    Every batch publishes a whole new list; repeating a batch gives the same one.
    Read it with ``read_top_k_cohort``.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        stored.replace_table(spark, table_path, better_list(stored.read_whole(spark, table_path), batch, k))

    writer = (cohort_updates(events, jobs, people, ranks).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_top_k_cohort(spark: SparkSession, table_path: str) -> DataFrame:
    """The list as the latest batch left it."""
    return stored.read_whole(spark, table_path)


def run_dedupe(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each submission id once to the clean event table at ``out_path``."""
    writer = (distinct_event_stream(events)
              .select(*[f.name for f in SUBMISSIONS.fields])
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_status_updates(events: DataFrame) -> DataFrame:
    """Running counts per UTC day and status; late events still count."""
    distinct = distinct_event_stream(events).where(F.col("submitted_at").isNotNull())
    return (distinct.groupBy(utc_date(F.col("submitted_at")).alias("day"), "submission_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(is_late(), True)).alias("n_late")))


def run_daily_status_counts(events: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    return _upsert_sink(daily_status_updates(events), table_path, DAY_STATUS,
                        checkpoint, available_now)


def windowed_status_counts(events: DataFrame, watermark: str = "2 days",
                           window: str = "1 hour") -> DataFrame:
    """Event-time window counts per status that close once the watermark passes.

    Events later than the watermark are dropped, and so is their count;
    de-duplication shares the same watermark, so its state is bounded too.
    """
    timed = events.where(F.col("submitted_at").isNotNull()).withWatermark("submitted_at", watermark)
    distinct = timed.dropDuplicatesWithinWatermark(["submission_id"])
    counts = distinct.groupBy(F.window("submitted_at", window).alias("w"), "submission_type") \
                     .agg(F.count(F.lit(1)).alias("n_events"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "submission_type", "n_events")


def run_windowed_status_counts(events: DataFrame, out_path: str, checkpoint: str,
                               watermark: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append each closed hourly window once to the Parquet table at ``out_path``."""
    writer = (windowed_status_counts(events, watermark)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def reply_outcome_updates(replies: DataFrame) -> DataFrame:
    """Running counts of reply outcomes per UTC hour."""
    c = classified(replies)
    return (c.groupBy(utc_hour(F.col("requested_at")).alias("hour"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_replies"),
                 F.sum("n_results").cast("bigint").alias("n_scores")))


def run_reply_outcomes(replies: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    return _upsert_sink(reply_outcome_updates(replies), table_path, OUTCOME_HOUR,
                        checkpoint, available_now)
