"""Scorer replies: classification, score rows, the text report, latest result per pair,
call health and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.render import reply_blocks
from hirelens.functions.replies import reply_parts, top_score
from hirelens.functions.time import utc_date, utc_month
from hirelens.operators.joins import as_of_join


def classified(replies: DataFrame) -> DataFrame:
    """Replies with ``outcome``, ``n_results``, ``model_version`` and the fields of the kept result elements."""
    return (replies.withColumn("_r", reply_parts(F.col("body")))
                   .withColumn("outcome", F.col("_r.outcome"))
                   .withColumn("n_results", F.col("_r.n_results"))
                   .withColumn("model_version", F.col("_r.model_version"))
                   .withColumn("results", F.col("_r.results"))
                   .drop("_r"))


def classify_match_replies(replies: DataFrame) -> DataFrame:
    c = classified(replies)
    return c.select("reply_id", "person_id", "job_id", "http_status", "outcome", "n_results",
                    (F.col("outcome") == "malformed").alias("has_raw"))


def explode_match_scores(replies: DataFrame) -> DataFrame:
    """One row per result object, up to the first non-object element of each reply."""
    c = classified(replies).select("reply_id", "person_id", "job_id",
                                   F.posexplode("results").alias("pos", "_e"))
    f = F.col("_e")
    return c.select("reply_id", F.col("pos").cast("int"), "person_id", "job_id",
                    f["id"].alias("id"), f["score"].alias("score"),
                    f["confidence"].alias("confidence"), f["consistency"].alias("consistency"),
                    f["detailed_scoring"].alias("detailed_scoring"))


def render_score_report(replies: DataFrame) -> DataFrame:
    """One text block per score row and one raw block per malformed reply.

    Score blocks take their position as ``seq``; the raw block takes
    ``n_results``.
    """
    c = classified(replies).where((F.col("n_results") > 0) | (F.col("outcome") == "malformed"))
    blocks = reply_blocks(F.col("body"), F.col("outcome"), F.col("n_results"))
    return c.select("reply_id", F.posexplode(blocks).alias("seq", "block")) \
            .select("reply_id", F.col("seq").cast("int"), "block")


def reply_scores(replies: DataFrame) -> DataFrame:
    """Classified replies with the top score of each, ignoring null and NaN."""
    return classified(replies).withColumn("top_score", top_score(F.col("results")))


def latest_reply_per_pair(replies: DataFrame) -> DataFrame:
    """Per pair: its most recent reply (ties to the larger id), its calls and ok calls.

    The id has an aggregate of its own, so that no reply is parsed where only ids are asked for.
    """
    scored = reply_scores(replies)
    order = ["requested_at", "reply_id"]
    agg = scored.groupBy("person_id", "job_id").agg(
        F.max(F.struct(*order)).alias("_id"), F.max(F.struct(*order, "outcome", "n_results", "top_score")).alias("_l"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("outcome") == "ok", True)).alias("n_ok"))
    return agg.select("person_id", "job_id", F.col("_id.reply_id").alias("reply_id"),
                      F.col("_l.outcome").alias("outcome"), F.col("_l.n_results").alias("n_results"),
                      F.col("_l.top_score").alias("top_score"), "n_calls", "n_ok")


def scored_at(replies: DataFrame) -> DataFrame:
    """When each pair was last called, for pairs whose latest reply is ok."""
    latest = F.max_by(F.struct("outcome", "requested_at"), F.struct("requested_at", "reply_id"))
    return (classified(replies).groupBy("person_id", "job_id").agg(latest.alias("_l")).where("_l.outcome = 'ok'")
            .select("person_id", "job_id", F.col("_l.requested_at").alias("scored_at")))


def stale_scores(scored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Scored pairs whose job, candidate or CV changed after ``scored_at``, with a flag for each.

    ``scored`` has the pair, ``scored_at``, its cleaned ``cv_url`` and the times
    ``job_updated_at`` and ``person_updated_at``; ``downloads`` has ``cv_url, fetched_at,
    fetch_id, digest`` of each successful one.  A CV changed if the newest text came
    later and is not the one known when the pair was scored.
    """
    known = as_of_join(scored, downloads, "cv_url", "scored_at", [F.col("fetched_at"), F.col("fetch_id")], "person_id")
    later = lambda time: F.coalesce(F.col(time) > F.col("scored_at"), F.lit(False))
    other_text = ~F.col("before.digest").eqNullSafe(F.col("newest.digest"))
    return known.select(
        "person_id", "job_id", "scored_at", later("job_updated_at").alias("job_changed"),
        later("person_updated_at").alias("person_changed"),
        (later("newest.fetched_at") & other_text).alias("cv_changed")).where("job_changed or person_changed or cv_changed")


def reply_health_daily(replies: DataFrame) -> DataFrame:
    c = classified(replies)
    outcome = F.col("outcome")
    return (c.groupBy(utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(outcome == "ok", True)).alias("n_ok"),
                 F.count(F.when(outcome == "empty", True)).alias("n_empty"),
                 F.count(F.when(outcome == "malformed", True)).alias("n_malformed"),
                 F.count(F.when(F.col("http_status") != 200, True)).alias("n_http_error"),
                 F.sum("n_results").cast("bigint").alias("n_scores"),
                 F.avg("latency_ms").alias("mean_latency_ms")))


def scorer_latency_percentiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per month and status (rank error <= n/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    agg = (replies.groupBy(utc_month(F.col("requested_at")).alias("month"), "http_status")
           .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q"), F.max("latency_ms").alias("max_ms")))
    return agg.select("month", "http_status", "n_calls",
                      F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
                      F.col("_q")[2].cast("int").alias("p99"), F.col("max_ms").cast("int"))


def pairs_needing_scoring(cohort: DataFrame, latest: DataFrame) -> DataFrame:
    """Cohort pairs whose latest reply is not ok, or that were never called."""
    joined = cohort.select("person_id", "job_id").join(
        latest.select("person_id", "job_id", "outcome", "n_calls"), ["person_id", "job_id"], "left")
    return (joined.where(F.col("outcome").isNull() | (F.col("outcome") != "ok"))
            .select("person_id", "job_id", F.col("outcome").alias("last_outcome"),
                    F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint").alias("n_calls")))


def scoring_reasons(cohort: DataFrame, latest: DataFrame, stale: DataFrame) -> DataFrame:
    """Why each cohort pair is to be scored: ``new``, ``failed`` or ``changed``; null if its score still holds."""
    pair = ["person_id", "job_id"]
    joined = cohort.select(*pair).join(latest.select(*pair, "outcome"), pair, "left").join(
        stale.select(*pair, F.lit(True).alias("_stale")), pair, "left")
    reason = F.when(F.col("outcome").isNull(), "new").when(F.col("outcome") != "ok", "failed").when(F.col("_stale"), "changed")
    return joined.select(*pair, reason.alias("reason"))


def unscored_cohort_report(cohort: DataFrame, enriched: DataFrame, latest: DataFrame) -> DataFrame:
    """Per cohort job: pairs, pairs with CV text, pairs called and pairs with a usable score."""
    pairs = cohort.select("person_id", "job_id")
    cv = enriched.select("person_id", "job_id", "cv_status")
    calls = latest.select("person_id", "job_id", "outcome")
    joined = pairs.join(cv, ["person_id", "job_id"], "left").join(calls, ["person_id", "job_id"], "left")
    return (joined.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.count(F.when(F.col("cv_status") == "ok", True)).alias("n_with_cv"),
                 F.count(F.when(F.col("outcome").isNotNull(), True)).alias("n_called"),
                 F.count(F.when(F.col("outcome") == "ok", True)).alias("n_scored")))


def logged_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Answer requests from the log: the latest reply to each pair, where it was ever called."""
    pair = ["person_id", "job_id"]
    columns = [c for c in replies.columns if c not in pair]
    latest = replies.join(requests.select(*pair), pair, "left_semi").groupBy(*pair).agg(
        F.max_by(F.struct(*columns), F.struct("requested_at", "reply_id")).alias("_l"))
    return latest.select(*pair, "_l.*")


def reply_retry_backlog(replies: DataFrame) -> DataFrame:
    """Pairs none of whose logged replies gave a usable score, to send again.

    Per pair: the number of calls, and the HTTP status, outcome and time of
    the most recent call (ties to the larger reply id).  One aggregate per
    pair with map-side partial results.
    """
    c = classified(replies)
    last = F.max_by(F.struct("http_status", "outcome", "requested_at"),
                    F.struct("requested_at", "reply_id"))
    agg = c.groupBy("person_id", "job_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("outcome") == "ok", True)).alias("_n_ok"),
        last.alias("_last"))
    return agg.where(F.col("_n_ok") == 0).select(
        "person_id", "job_id", F.col("n_calls").cast("bigint").alias("n_calls"),
        F.col("_last.http_status").alias("last_http_status"),
        F.col("_last.outcome").alias("last_outcome"),
        F.col("_last.requested_at").alias("last_requested_at"))
