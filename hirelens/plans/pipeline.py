"""Stored stages of the evaluation run: prepare, ingest, extract, enrich, score, report.

Each stage writes its output below ``out_dir`` (by default a fresh folder under
the session's checkpoint root) and returns it read back, so later stages and
retries never repeat external calls or recompute long lineages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.requests import match_request
from hirelens.functions.status import REJECT_FIRST_RANKS
from hirelens.functions.text import clean_text
from hirelens.operators import cvs, replies as rp
from hirelens.operators.cohort import cohort_keys, cohort_pairs, top_k_cohort
from hirelens.operators.submissions import split_ingest
from hirelens.plans import merges, reports
from hirelens.plans.documents import CALLS_PER_HOST, extract_documents, fetch_by_host, fetch_documents, host_schedule
from hirelens.plans.records import complete_records
from hirelens.plans.runs import Run
from hirelens.plans.scoring import as_reply_log, send_recorded, send_requests
from hirelens.schemas import CV_FILES, ENRICHED_RECORD, PREPARED_RECORD, PREPARED_RECORD_FIELDS, SUBMISSIONS
from hirelens.session import run_folder
from hirelens.sources import tables as tb
from hirelens.sources.records import append_report, read_records, write_records


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _out(spark, out_dir, name):
    return out_dir or run_folder(spark, name)


def prepare_cohort(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   k: int | None = None, ranks: dict | None = None) -> DataFrame:
    """Write every cohort pair's request-ready record as JSON records and return them.

    ``k`` keeps only the pairs that got furthest, by the status order ``ranks``.
    """
    out = _out(spark, out_dir, "prepare_cohort")
    return _prepared(spark, out, complete_records(reports.cohort_links(spark, base_dir, k, ranks), tb.jobs(spark, base_dir)))


def _prepared(spark: SparkSession, out: str, records: DataFrame) -> DataFrame:
    write_records(records, f"{out}/records")
    return read_records(spark, f"{out}/records", PREPARED_RECORD)


def export_prepared_records_json(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Prepared records after a JSON write and read: nulls, non-ASCII text and ids intact."""
    return prepare_cohort(spark, base_dir, _out(spark, out_dir, "export_prepared_records_json"))


def ingest_submissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store distinct keyed status events, and quarantine rows lacking a person or job."""
    out = _out(spark, out_dir, "ingest_submissions")
    clean, quarantine = split_ingest(tb.submissions(spark, base_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/submissions")
    return spark.read.schema(SUBMISSIONS).parquet(f"{out}/submissions")


def stored_attempts(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The extracted text of every download attempt, stored before reuse."""
    return _stage(cvs.extract_attempts(tb.cv_files(spark, base_dir)), f"{out}/cv_text")


def extract_cv_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised text or a failure flag for every download attempt, stored."""
    out = _out(spark, out_dir, "extract_cv_text")
    return stored_attempts(spark, base_dir, out).select("fetch_id", "url", "text", "failed")


def enrich_cv_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach CV text from the download log to every prepared record.

    Writes the enriched records as JSON (nulls kept) and a table of pairs whose
    CV failed or was never fetched; that table holds no CV text.
    """
    out = _out(spark, out_dir, "enrich_cv_text")
    links = reports.cohort_links(spark, base_dir)
    # Stored first, so that adaptive execution can split the records of a link that many people share.
    by_url = _stage(cvs.cv_text_by_clean_url(stored_attempts(spark, base_dir, out)), f"{out}/cv_text_by_url")
    enriched = _stage(complete_records(links, tb.jobs(spark, base_dir), lambda rows: cvs.attach_cv_text(rows, by_url)),
                      f"{out}/enriched_stage")
    # Each record is also there without its CV text, so job texts are cleaned and joined only once.
    _prepared(spark, out, enriched.select(*PREPARED_RECORD_FIELDS))
    write_records(enriched.select(*[f.name for f in ENRICHED_RECORD.fields]), f"{out}/enriched")
    (enriched.where(F.col("cv_status").isin("failed", "not_fetched"))
             .select("person_id", "job_id", "cv_url", "cv_status")
             .write.mode("overwrite").parquet(f"{out}/cv_failures"))
    return enriched.select("person_id", "job_id", "cv_url", "cv_status", "cvtext")


def stale_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 replies: DataFrame | None = None) -> DataFrame:
    """Cohort pairs to score again: their job, candidate or CV changed since their latest usable reply.

    ``replies`` is the reply log to go by, if it is not the one in the tables.
    """
    out = _out(spark, out_dir, "stale_scores")
    subs, jobs, people = (read(spark, base_dir) for read in (tb.submissions, tb.jobs, tb.people))
    pairs = cohort_pairs(subs, jobs, people).select("person_id", "job_id")
    scored = (pairs.join(rp.scored_at(replies or tb.match_replies(spark, base_dir)), ["person_id", "job_id"])
              .join(jobs.select(F.col("id").alias("job_id"), F.col("updated_at").alias("job_updated_at")), "job_id")
              .join(people.select(F.col("id").alias("person_id"), F.col("updated_at").alias("person_updated_at"),
                                  clean_text(F.col("cv_url")).alias("cv_url")), "person_id"))
    downloads = cvs.extract_attempts(tb.cv_files(spark, base_dir)).where(~F.col("failed")).select(
        clean_text(F.col("url")).alias("cv_url"), "fetched_at", "fetch_id", F.sha2("text", 256).alias("digest"))
    return rp.stale_scores(_stage(scored, f"{out}/scored"), downloads)


def build_match_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON scoring request of every enriched record, keyed by pair."""
    return reports.enriched_records(spark, base_dir).select(
        "person_id", "job_id", match_request().alias("request"))


def render_score_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the score log of the reply table and append it to the text report."""
    out = _out(spark, out_dir, "render_score_report")
    blocks = _stage(rp.render_score_report(tb.match_replies(spark, base_dir)), f"{out}/blocks")
    append_report(blocks, f"{out}/report")
    return blocks


def fetch_cv_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       fetcher_factory: Callable | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Download every distinct CV link of the people table once and store the result."""
    out = _out(spark, out_dir, "fetch_cv_documents")
    urls = (tb.people(spark, base_dir).select(F.col("cv_url").alias("url"))
            .where(F.col("url").isNotNull() & (F.col("url") != "")))
    return _stage(fetch_documents(urls, fetcher_factory, partitions), f"{out}/documents")


def fetch_missing_cvs(spark: SparkSession, base_dir: str, attempts: DataFrame, texts_table: str, out_dir: str | None = None,
                      fetcher: Callable[[DataFrame], DataFrame] | None = None, per_host: int = CALLS_PER_HOST) -> DataFrame:
    """Download the CVs that the cohort still lacks after ``attempts``, and merge them into ``texts_table``.

    ``fetcher`` answers a table of ``url, host, wave, lane`` with rows of ``url, fetched_at,
    http_status, content_type, body, error``, at most one for each URL; the default calls the URLs
    themselves.  Given the same ``out_dir``, a run that broke off goes on without repeating a
    finished call.  The texts are those that ``merges.read_latest_cv`` reads.
    """
    out = _out(spark, out_dir, "fetch_missing_cvs")
    run = Run(spark, out, {"tables": base_dir, "per_host": per_host})
    people = tb.people(spark, base_dir)
    due = lambda: cvs.cv_fetch_worklist(cohort_pairs(tb.submissions(spark, base_dir), tb.jobs(spark, base_dir), people),
                                        people, cvs.extract_attempts(attempts))
    schedule = run.stage("schedule", lambda: host_schedule(due(), per_host))
    fetch = fetcher or (lambda urls: fetch_by_host(urls, f"{out}/ledger"))
    answers = run.stage("answers", lambda: fetch(schedule).withColumn("fetch_id", F.xxhash64("url", "fetched_at")))
    merges.merge_latest_cv(spark, texts_table, answers)
    texts = cvs.extract_attempts(answers.withColumn("url", F.struct("url", "http_status"))).select("url.*", "text", "failed")
    return schedule.drop("lane").join(texts, "url", "left").select(
        "url", "host", "wave", "http_status", "text", F.coalesce("failed", F.lit(True)).alias("failed"))


def _send_and_store(enriched: DataFrame, out: str, transport_factory, partitions) -> DataFrame:
    requests = enriched.select("person_id", "job_id", match_request().alias("request"))
    return _stage(send_requests(requests, transport_factory, partitions), f"{out}/calls")


def score_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                transport_factory: Callable | None = None, partitions: int | None = None,
                k: int | None = None, ranks: dict | None = None) -> DataFrame:
    """Send one request per enriched cohort pair, or the top ``k``, and store status, body and errors."""
    out = _out(spark, out_dir, "score_pairs")
    enriched = _stage(reports.enriched_records(spark, base_dir, k, ranks), f"{out}/enriched")
    return _send_and_store(enriched, out, transport_factory, partitions)


def refresh_scores(spark: SparkSession, base_dir: str, replies: DataFrame, results_table: str, out_dir: str | None = None,
                   scorer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Score the cohort pairs that are new, failed or changed, going by the log ``replies``.

    The answers are merged into ``results_table`` (see ``merges.merge_latest_reply``), which
    holds the results of that log, and appended to the text report.  ``scorer``
    answers a table of ``person_id, job_id, request`` with rows shaped like the reply
    log; the default calls the scoring service.  Given the same ``out_dir``, a run
    that broke off goes on without sending an answered pair again.  Returns every
    cohort pair with the reason why it was sent, if it was, and its current result.
    """
    out, pair = _out(spark, out_dir, "refresh_scores"), ["person_id", "job_id"]
    run = Run(spark, out, {"tables": base_dir, "results": results_table})
    tables = [read(spark, base_dir) for read in (tb.submissions, tb.jobs, tb.people)]
    reasons = run.stage("reasons", lambda: rp.scoring_reasons(
        cohort_pairs(*tables), rp.latest_reply_per_pair(replies), stale_scores(spark, base_dir, out, replies)))
    due = reasons.where("reason is not null").select(*pair)
    requests = run.stage("requests", lambda: reports.enriched_records(spark, base_dir, only=due).select(
        *pair, match_request().alias("request")))
    send = scorer or (lambda asked: as_reply_log(send_recorded(asked, f"{out}/ledger")))
    answers = run.stage("answers", lambda: send(requests))
    merges.merge_latest_reply(spark, results_table, answers)
    run.stage("blocks", lambda: _reported(answers, out))
    current = merges.read_latest_reply(spark, results_table).select(*pair, "reply_id", "outcome", "top_score")
    return reasons.join(current, pair, "left")


def _reported(replies: DataFrame, out: str) -> DataFrame:
    """The replies' text blocks, appended to the report."""
    blocks = rp.render_score_report(replies)
    append_report(blocks, f"{out}/report")
    return blocks


def score_and_report(spark: SparkSession, base_dir: str, enriched_path: str | None = None,
                     out_dir: str | None = None, transport_factory: Callable | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Read enriched records, score them, store replies and scores, append the report.

    Returns one row per call with its outcome and score count.
    """
    out = _out(spark, out_dir, "score_and_report")
    if enriched_path is None:
        enriched_path = f"{out}/enriched"
        write_records(reports.enriched_records(spark, base_dir)
                      .select(*[f.name for f in ENRICHED_RECORD.fields]), enriched_path)
    enriched = read_records(spark, enriched_path, ENRICHED_RECORD)
    calls = _send_and_store(enriched, out, transport_factory, partitions)
    log = as_reply_log(calls)
    rp.explode_match_scores(log).write.mode("overwrite").parquet(f"{out}/scores")
    append_report(rp.render_score_report(log), f"{out}/report")
    outcomes = rp.classify_match_replies(log).select("person_id", "job_id", "outcome", "n_results")
    return calls.join(outcomes, ["person_id", "job_id"], "left").select(
        "person_id", "job_id", "http_status", "error", "outcome", "n_results")


def full_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
             fetcher_factory: Callable | None = None, extractor_factory: Callable | None = None,
             transport_factory: Callable | None = None, partitions: int | None = None,
             k: int | None = None, ranks: dict | None = None) -> DataFrame:
    """Prepare the cohort, fetch and extract CVs, score every pair and write the score log.

    ``k`` keeps only the pairs that got furthest, by the status order ``ranks``;
    by default the whole cohort is scored.
    """
    out = _out(spark, out_dir, "full_run")
    links = reports.cohort_links(spark, base_dir, k, ranks)
    _prepared(spark, out, complete_records(links, tb.jobs(spark, base_dir)))
    # Records hold cleaned links; downloads need them as stored.
    urls = tb.people(spark, base_dir).where(F.col("cv_url") != "").select(
        F.col("id").alias("person_id"), F.col("cv_url").alias("url"))
    wanted = urls.join(links.select("person_id").distinct(), "person_id", "left_semi")
    fetched = _stage(fetch_documents(wanted, fetcher_factory, partitions), f"{out}/documents")
    texts = _stage(extract_documents(fetched, extractor_factory), f"{out}/texts")
    by_person = wanted.join(texts, "url").select("person_id", F.col("text").alias("cvtext"))
    enriched = complete_records(links, tb.jobs(spark, base_dir), lambda rows: rows.join(by_person, "person_id", "left"))
    enriched_path = f"{out}/enriched"
    write_records(enriched.select(*PREPARED_RECORD_FIELDS, "cvtext"), enriched_path)
    return score_and_report(spark, base_dir, enriched_path, out, transport_factory, partitions)


def validate_top_k(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int | None = 100,
                   ranks: dict | None = REJECT_FIRST_RANKS,
                   scorer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Take the first ``k`` cohort pairs under a status ranking through all stages, from record to report.

    ``scorer`` answers a table of ``person_id, job_id, request`` with rows shaped
    like the reply log; by default each pair gets its latest logged reply.
    ``k=None`` takes the whole cohort.  Every pair has a row in the result, also
    without a CV or a reply.  A run that broke off goes on at its first unfinished
    stage when it is given the same ``out_dir`` and settings, so no finished
    stage calls the scorer again.
    """
    out, pair = _out(spark, out_dir, "validate_top_k"), ["person_id", "job_id"]
    run = Run(spark, out, {"tables": base_dir, "k": k, "ranks": ranks})
    tables = [read(spark, base_dir) for read in (tb.submissions, tb.jobs, tb.people)]
    cohort = run.stage("cohort", lambda: cohort_keys(*tables, ranks=ranks) if k is None else
                       top_k_cohort(*tables, k=k, ranks=ranks))
    records = run.stage("records", lambda: reports.prepared_records(spark, base_dir, ranks=ranks, only=cohort), PREPARED_RECORD)
    texts = run.stage("cv_texts", lambda: cvs.cv_text_by_clean_url(cvs.extract_attempts(tb.cv_files(spark, base_dir)), records))
    enriched = run.stage("enriched", lambda: cvs.attach_cv_text(records, texts),
                         T.StructType(ENRICHED_RECORD.fields + [T.StructField("cv_status", T.StringType())]))
    requests = enriched.select(*pair, match_request().alias("request"))
    answer = scorer or (lambda asked: rp.logged_replies(asked, tb.match_replies(spark, base_dir)))
    replies = run.stage("replies", lambda: answer(requests))
    run.stage("blocks", lambda: _reported(replies, out))
    scored = rp.reply_scores(replies).select(*pair, "http_status", "outcome", "top_score")
    return (cohort.join(enriched.select(*pair, "cv_status"), pair, "left").join(scored, pair, "left")
            .select("seq", *pair, "submission_type", "cv_status", "http_status",
                    F.coalesce("outcome", F.lit("no_reply")).alias("outcome"), "top_score"))
