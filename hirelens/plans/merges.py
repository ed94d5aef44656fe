"""Incremental upkeep of the stored per-pair and per-URL tables.

A batch of new rows is summarised with the same aggregate as the full job,
then added to the stored table as a change (see ``sources.stored``); history is
never recomputed.  A pair or link has few events, so their ids are kept beside the
row and counted: an event that comes again, in the same batch or a later one,
changes nothing, and a merge that broke off can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.status import best_status_key, status_rank
from hirelens.operators.cohort import keyed_submissions
from hirelens.operators.cvs import extract_attempts
from hirelens.operators.replies import reply_scores
from hirelens.sources import stored

PAIR = ["person_id", "job_id"]

# Columns stored beside the visible ones, so later batches can break ties.
BEST_HIDDEN = ["_ids"]
CV_HIDDEN = ["_fetch_id", "_ids"]
REPLY_HIDDEN = ["_requested_at", "_ids", "_ok_ids"]


def _all_ids(column: str):
    """The distinct ids of several rows' lists."""
    return F.array_distinct(F.flatten(F.collect_list(column)))


def _number(ids: str):
    return F.size(ids).cast("bigint")


def best_status_summary(submissions: DataFrame) -> DataFrame:
    """Best status per pair with distinct events counted, as stored."""
    status = F.col("submission_type")
    out = keyed_submissions(submissions).groupBy(*PAIR).agg(
        F.min(best_status_key(status, status_rank(status))).alias("_b"), F.collect_set("submission_id").alias("_ids"))
    return out.select(*PAIR, F.col("_b.status").alias("submission_type"), F.col("_b.rank").alias("status_rank"),
                      _number("_ids").alias("n_rows"), "_ids")


def _combine_best(rows: DataFrame) -> DataFrame:
    key = best_status_key(F.col("submission_type"), F.col("status_rank"))
    out = rows.groupBy(*PAIR).agg(F.min(key).alias("_b"), _all_ids("_ids").alias("_ids"))
    return out.select(*PAIR, F.col("_b.status").alias("submission_type"),
                      F.col("_b.rank").alias("status_rank"), _number("_ids").alias("n_rows"), "_ids")


def cv_summary(cv_files: DataFrame) -> DataFrame:
    """Latest attempt per URL with its fetch id, as stored."""
    a = extract_attempts(cv_files)
    last = F.max_by(F.struct("text", "failed", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id"))
    out = a.groupBy("url").agg(last.alias("_l"), F.collect_set("fetch_id").alias("_ids"))
    return out.select("url", F.col("_l.text").alias("text"), F.col("_l.failed").alias("failed"),
                      _number("_ids").alias("n_attempts"), F.col("_l.fetched_at").alias("last_fetched_at"),
                      F.col("_l.fetch_id").alias("_fetch_id"), "_ids")


def _combine_cv(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("text", "failed", "last_fetched_at", "_fetch_id"),
                    F.struct("last_fetched_at", "_fetch_id"))
    out = rows.groupBy("url").agg(last.alias("_l"), _all_ids("_ids").alias("_ids"))
    return out.select("url", "_l.text", "_l.failed", _number("_ids").alias("n_attempts"),
                      "_l.last_fetched_at", "_l._fetch_id", "_ids")


def reply_summary(replies: DataFrame) -> DataFrame:
    """Latest reply per pair with its request time, as stored."""
    scored = reply_scores(replies)
    last = F.max_by(F.struct("reply_id", "outcome", "n_results", "top_score", "requested_at"),
                    F.struct("requested_at", "reply_id"))
    out = scored.groupBy(*PAIR).agg(
        last.alias("_l"), F.collect_set("reply_id").alias("_ids"),
        F.collect_set(F.when(F.col("outcome") == "ok", F.col("reply_id"))).alias("_ok_ids"))
    return out.select(*PAIR, "_l.reply_id", "_l.outcome", "_l.n_results", "_l.top_score",
                      _number("_ids").alias("n_calls"), _number("_ok_ids").alias("n_ok"),
                      F.col("_l.requested_at").alias("_requested_at"), "_ids", "_ok_ids")


def _combine_reply(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("reply_id", "outcome", "n_results", "top_score", "_requested_at"),
                    F.struct("_requested_at", "reply_id"))
    out = rows.groupBy(*PAIR).agg(last.alias("_l"), _all_ids("_ids").alias("_ids"),
                                  _all_ids("_ok_ids").alias("_ok_ids"))
    return out.select(*PAIR, "_l.reply_id", "_l.outcome", "_l.n_results", "_l.top_score",
                      _number("_ids").alias("n_calls"), _number("_ok_ids").alias("n_ok"), "_l._requested_at",
                      "_ids", "_ok_ids")


def merge_best_status(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Fold a batch of status events into the stored best-status table."""
    stored.update_stored(spark, path, best_status_summary(batch), _combine_best)


def merge_latest_cv(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Fold a batch of download attempts into the stored per-URL text table."""
    stored.update_stored(spark, path, cv_summary(batch), _combine_cv)


def merge_latest_reply(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Fold a batch of scoring replies into the stored per-pair latest-reply table."""
    stored.update_stored(spark, path, reply_summary(batch), _combine_reply)


def read_best_status(spark: SparkSession, path: str) -> DataFrame:
    return stored.read_stored(spark, path, _combine_best).drop(*BEST_HIDDEN)


def read_latest_cv(spark: SparkSession, path: str) -> DataFrame:
    return stored.read_stored(spark, path, _combine_cv).drop(*CV_HIDDEN)


def read_latest_reply(spark: SparkSession, path: str) -> DataFrame:
    return stored.read_stored(spark, path, _combine_reply).drop(*REPLY_HIDDEN)
