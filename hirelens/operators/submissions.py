"""Status-event hygiene: ingestion, replay and lateness audits, orphans and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.status import STATUS_RANKS, best_status_key, status_rank
from hirelens.functions.text import trim_whitespace
from hirelens.functions.time import seconds_between, utc_month
from hirelens.operators.cohort import keyed_submissions
from hirelens.schemas import SUBMISSIONS

LATE_SECONDS = 86_400


def distinct_events(submissions: DataFrame) -> DataFrame:
    """One row per submission_id.  Replays are identical rows, so any copy serves."""
    return submissions.dropDuplicates(["submission_id"])


def is_late(submitted_at="submitted_at", loaded_at="loaded_at", seconds: int = LATE_SECONDS):
    """True when the row reached the table more than ``seconds`` after it happened."""
    return seconds_between(F.col(submitted_at), F.col(loaded_at)) > F.lit(seconds)


def split_ingest(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: distinct keyed events, and rows lacking a person or job.

    Values are kept exactly as read.  Running the split on ``clean`` again
    returns the same rows.
    """
    cols = [f.name for f in SUBMISSIONS.fields]
    keyed = F.col("person_id").isNotNull() & F.col("job_id").isNotNull()
    clean = distinct_events(submissions.where(keyed)).select(*cols)
    quarantine = submissions.where(~keyed).select(*cols)
    return clean, quarantine


def status_ranks(submissions: DataFrame, ranks: dict | None = None) -> DataFrame:
    """Every submission row (replays included) with the rank of its status."""
    return submissions.select(
        "submission_id", "submission_type",
        status_rank(F.col("submission_type"), ranks).alias("status_rank"))


def status_value_audit(submissions: DataFrame) -> DataFrame:
    """Each distinct status value with row and event counts, and its known spelling."""
    known_values = list(STATUS_RANKS)
    counts = (submissions.groupBy("submission_type")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("submission_id").alias("n_events")))
    canon = F.lower(trim_whitespace(F.col("submission_type")))
    return counts.select(
        "submission_type", "n_rows", "n_events",
        F.coalesce(F.col("submission_type").isin(*known_values), F.lit(False)).alias("known"),
        F.when(canon.isin(*known_values), canon).alias("canonical"))


def late_arriving(submissions: DataFrame, seconds: int = LATE_SECONDS) -> DataFrame:
    """Distinct events loaded more than ``seconds`` after they happened, with the delay."""
    late = (submissions.where(F.col("submitted_at").isNotNull() & is_late(seconds=seconds))
            .select("submission_id", "submitted_at", "loaded_at"))
    return distinct_events(late).withColumn(
        "delay_hours", seconds_between(F.col("submitted_at"), F.col("loaded_at")) / F.lit(3600.0))


def replayed(submissions: DataFrame) -> DataFrame:
    """Submission ids held by two or more rows, and whether all copies agree."""
    row = F.struct(*[F.col(c) for c in submissions.columns])
    return (submissions.groupBy("submission_id")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct(row).alias("_versions"))
            .where(F.col("n_copies") >= 2)
            .select("submission_id", "n_copies", (F.col("_versions") == 1).alias("identical")))


def orphans(submissions: DataFrame, jobs: DataFrame, people: DataFrame) -> DataFrame:
    """Rows whose key is missing or points at no person or job, with the first reason."""
    person_ids = people.select(F.col("id").alias("person_id"), F.lit(True).alias("_p"))
    job_ids = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_j"))
    joined = (submissions.select("submission_id", "person_id", "job_id")
              .join(person_ids, "person_id", "left")
              .join(job_ids, "job_id", "left"))
    reason = (F.when(F.col("person_id").isNull(), "null_person")
              .when(F.col("job_id").isNull(), "null_job")
              .when(F.col("_p").isNull(), "unknown_person")
              .when(F.col("_j").isNull(), "unknown_job"))
    return (joined.select("submission_id", "person_id", "job_id", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def monthly_status_counts(submissions: DataFrame) -> DataFrame:
    """Distinct events per UTC month and status, with their pairs and late arrivals."""
    events = distinct_events(submissions.where(F.col("submitted_at").isNotNull()))
    pair = F.when(F.col("person_id").isNotNull() & F.col("job_id").isNotNull(),
                  F.struct("person_id", "job_id"))
    return (events.groupBy(utc_month(F.col("submitted_at")).alias("month"),
                           F.col("submission_type").alias("status"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(pair).alias("n_pairs"),
                 F.count(F.when(is_late(), True)).alias("n_late")))


def pair_status_history(submissions: DataFrame) -> DataFrame:
    """Per pair: statuses in event order, best and latest status, first and last times.

    Events are ordered by time, then id, with unknown times last; replays count
    once.  A pair holds a handful of events, so its list stays small.
    """
    events = distinct_events(keyed_submissions(submissions))
    ts, sid, typ = F.col("submitted_at"), F.col("submission_id"), F.col("submission_type")
    ordered = F.sort_array(F.collect_list(F.struct(ts.isNull().alias("a"), ts.alias("b"),
                                                   sid.alias("c"), typ.alias("d"))))
    latest = F.max(F.when(ts.isNotNull(), F.struct(ts.alias("a"), sid.alias("b"), typ.alias("c"))))
    best = F.min(best_status_key(typ, status_rank(typ)))
    agg = (events.groupBy("person_id", "job_id")
           .agg(ordered.alias("_events"), best.alias("_best"), latest.alias("_latest"),
                F.min(ts).alias("first_at"), F.max(ts).alias("last_at"),
                F.count(F.lit(1)).alias("n_events")))
    return agg.select(
        "person_id", "job_id",
        F.transform("_events", lambda e: e["d"]).alias("statuses"),
        F.col("_best.status").alias("best_status"),
        F.col("_latest.c").alias("latest_status"),
        "first_at", "last_at", "n_events")


def status_transition_counts(submissions: DataFrame) -> DataFrame:
    """How often a pair's status changed from one value to the next, in event order.

    Replays count once and events without a time are left out.  Each pair's
    events are ordered by time, then id; every step to a different status
    (null compared as a value) is one transition.  The window is partitioned
    by pair, so one job with a large share of the events still spreads over
    its many pairs, and the final counts are a small hash aggregate.
    """
    events = distinct_events(keyed_submissions(submissions).where(F.col("submitted_at").isNotNull()))
    order = Window.partitionBy("person_id", "job_id").orderBy("submitted_at", "submission_id")
    steps = events.select(
        "person_id", "job_id",
        F.lag("submission_type").over(order).alias("from_status"),
        F.col("submission_type").alias("to_status"),
        F.row_number().over(order).alias("_n"))
    changed = steps.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (changed.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n_transitions"),
                 F.count_distinct("person_id", "job_id").alias("n_pairs")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what these audits return; tests compare the Spark jobs against it.
_KNOWN = ("'hired','offer','second_interview','first_interview','recruiter_screen',"
          "'applicant','submitted','lead','onhold','reject'")
_WS = (r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")
_DISTINCT_EVENTS = "(SELECT DISTINCT ON (submission_id) * FROM submissions)"
_LATE = "(epoch_us(loaded_at) - epoch_us(submitted_at)) > 86400000000"

STATUS_VALUE_AUDIT_SQL = f"""
SELECT submission_type, count(*) AS n_rows, count(DISTINCT submission_id) AS n_events,
  coalesce(submission_type IN ({_KNOWN}), false) AS known,
  CASE WHEN lower(regexp_replace(submission_type, '^{_WS}+|{_WS}+$', '', 'g')) IN ({_KNOWN})
       THEN lower(regexp_replace(submission_type, '^{_WS}+|{_WS}+$', '', 'g')) END AS canonical
FROM submissions GROUP BY submission_type"""

LATE_ARRIVING_SUBMISSIONS_SQL = f"""
SELECT submission_id, submitted_at, loaded_at,
  (epoch_us(loaded_at) - epoch_us(submitted_at)) / 3600000000.0 AS delay_hours
FROM {_DISTINCT_EVENTS} e WHERE submitted_at IS NOT NULL AND {_LATE}"""

REPLAYED_SUBMISSIONS_SQL = """
SELECT submission_id, count(*) AS n_copies,
  count(DISTINCT row(person_id, job_id, submission_type, submitted_at, loaded_at, source)) = 1
    AS identical
FROM submissions GROUP BY submission_id HAVING count(*) >= 2"""

ORPHAN_SUBMISSIONS_SQL = """
SELECT s.submission_id, s.person_id, s.job_id,
  CASE WHEN s.person_id IS NULL THEN 'null_person' WHEN s.job_id IS NULL THEN 'null_job'
       WHEN p.id IS NULL THEN 'unknown_person' ELSE 'unknown_job' END AS reason
FROM submissions s LEFT JOIN people p ON p.id = s.person_id LEFT JOIN jobs j ON j.id = s.job_id
WHERE s.person_id IS NULL OR s.job_id IS NULL OR p.id IS NULL OR j.id IS NULL"""

MONTHLY_STATUS_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS month,
  submission_type AS status, count(*) AS n_events,
  count(DISTINCT CASE WHEN person_id IS NOT NULL AND job_id IS NOT NULL
                      THEN row(person_id, job_id) END) AS n_pairs,
  count(*) FILTER (WHERE {_LATE}) AS n_late
FROM {_DISTINCT_EVENTS} e WHERE submitted_at IS NOT NULL GROUP BY 1, 2"""

PAIR_STATUS_HISTORY_SQL = f"""
SELECT person_id, job_id,
  list(submission_type ORDER BY submitted_at NULLS LAST, submission_id) AS statuses,
  arg_min(submission_type, row(CASE submission_type WHEN 'hired' THEN 1 WHEN 'offer' THEN 2
    WHEN 'second_interview' THEN 3 WHEN 'first_interview' THEN 4 WHEN 'recruiter_screen' THEN 5
    WHEN 'applicant' THEN 6 WHEN 'submitted' THEN 7 WHEN 'lead' THEN 8 WHEN 'onhold' THEN 9
    WHEN 'reject' THEN 10 ELSE 11 END, submission_type IS NULL, submission_type)) AS best_status,
  arg_max_null(submission_type, row(submitted_at, submission_id))
    FILTER (WHERE submitted_at IS NOT NULL) AS latest_status,
  min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS n_events
FROM {_DISTINCT_EVENTS} e WHERE person_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY person_id, job_id"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (submission_id) * FROM submissions
           WHERE person_id IS NOT NULL AND job_id IS NOT NULL AND submitted_at IS NOT NULL),
s AS (SELECT person_id, job_id, submission_type AS to_status,
        lag(submission_type) OVER w AS from_status, row_number() OVER w AS n
      FROM e WINDOW w AS (PARTITION BY person_id, job_id ORDER BY submitted_at, submission_id))
SELECT from_status, to_status, count(*) AS n_transitions,
  count(DISTINCT row(person_id, job_id)) AS n_pairs
FROM s WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status"""
