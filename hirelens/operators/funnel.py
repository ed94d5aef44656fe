"""Hiring funnel measures: stage counts per job, stage reach, time to hire, channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.status import STATUS_RANKS, best_status_key, status_rank
from hirelens.functions.time import seconds_between
from hirelens.operators.cohort import best_status_per_pair, keyed_submissions

# Funnel classes of a pair's best status; rank 11 falls into n_other.
FUNNEL_CLASSES = {
    "n_hired": ["hired"],
    "n_offer": ["offer"],
    "n_interview": ["second_interview", "first_interview"],
    "n_screen": ["recruiter_screen"],
    "n_early": ["applicant", "submitted", "lead"],
    "n_onhold": ["onhold"],
    "n_reject": ["reject"],
}


def hiring_funnel_by_job(submissions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job: pairs by the furthest stage they reached.

    Pairs are counted per job with partial aggregation before the shuffle, so
    the hot job costs one row per map task; titles are joined to the per-job
    result, one row per job.
    """
    best = best_status_per_pair(submissions)
    status = F.col("submission_type")
    counts = [F.count(F.when(status.isin(*values), True)).alias(name)
              for name, values in FUNNEL_CLASSES.items()]
    per_job = best.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), *counts,
        F.count(F.when(F.col("status_rank") == 11, True)).alias("n_other"))
    names = jobs.select(F.col("id").alias("job_id"), F.col("name").alias("job_name"))
    cols = ["job_id", "job_name", "n_pairs", *FUNNEL_CLASSES, "n_other"]
    return per_job.join(names, "job_id", "left").select(*cols)


def stage_reach_counts(submissions: DataFrame) -> DataFrame:
    """For each known status: pairs that ever reached it and the share of them hired."""
    statuses = list(STATUS_RANKS)
    status = F.col("submission_type")
    flags = [F.max(status == F.lit(s)).alias(f"_{i}") for i, s in enumerate(statuses)]
    per_pair = keyed_submissions(submissions).groupBy("person_id", "job_id").agg(*flags)
    hired = F.coalesce(F.col("_0"), F.lit(False))
    sums = []
    for i, _ in enumerate(statuses):
        reached = F.coalesce(F.col(f"_{i}"), F.lit(False))
        sums += [F.count(F.when(reached, True)).alias(f"p{i}"),
                 F.count(F.when(reached & hired, True)).alias(f"h{i}")]
    totals = per_pair.agg(*sums)
    rows = F.array(*[F.struct(F.lit(s).alias("submission_type"),
                              F.lit(STATUS_RANKS[s]).alias("status_rank"),
                              F.col(f"p{i}").alias("n_pairs"), F.col(f"h{i}").alias("n_hired"))
                     for i, s in enumerate(statuses)])
    out = totals.select(F.inline(rows))
    return out.select(
        "submission_type", F.col("status_rank").cast("int"),
        F.col("n_pairs").cast("bigint"), F.col("n_hired").cast("bigint"),
        F.when(F.col("n_pairs") > 0, F.col("n_hired") / F.col("n_pairs")).alias("hire_rate"))


def time_to_hire(submissions: DataFrame) -> DataFrame:
    """For each hired pair: days from its first event to its first hired event.

    The window and the aggregate share the pair partitioning, so only one
    shuffle runs.
    """
    rows = keyed_submissions(submissions).where(F.col("submitted_at").isNotNull())
    pair = Window.partitionBy("person_id", "job_id")
    hired_at = F.min(F.when(F.col("submission_type") == "hired", F.col("submitted_at"))).over(pair)
    marked = rows.withColumn("_hired_at", hired_at).where(F.col("_hired_at").isNotNull())
    agg = marked.groupBy("person_id", "job_id").agg(
        F.min("submitted_at").alias("first_at"),
        F.min("_hired_at").alias("hired_at"),
        F.count_distinct(F.when(F.col("submitted_at") < F.col("_hired_at"),
                                F.col("submission_id"))).alias("n_steps"))
    return agg.select(
        "person_id", "job_id", "first_at", "hired_at",
        (seconds_between(F.col("first_at"), F.col("hired_at")) / F.lit(86400.0)).alias("days"),
        "n_steps")


def source_effectiveness(submissions: DataFrame) -> DataFrame:
    """Hire and reject rates of pairs by the channel of their earliest event."""
    ts, typ = F.col("submitted_at"), F.col("submission_type")
    first = F.min(F.struct(ts.isNull().alias("a"), ts.alias("b"),
                           F.col("submission_id").alias("c"), F.col("source").alias("d")))
    per_pair = (keyed_submissions(submissions).groupBy("person_id", "job_id")
                .agg(first.alias("_first"), F.min(best_status_key(typ, status_rank(typ))).alias("_best")))
    best = F.col("_best.status")
    return (per_pair.groupBy(F.col("_first.d").alias("source"))
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.count(F.when(best == "hired", True)).alias("n_hired"),
                 F.count(F.when(best == "reject", True)).alias("n_reject"))
            .withColumn("hire_rate", F.col("n_hired") / F.col("n_pairs")))


def distinct_candidates_per_job_approx(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per job: a HyperLogLog++ estimate of distinct candidates and the exact row count.

    Sketches merge map-side, so the hot job costs one fixed-size sketch per
    task rather than one shuffled row per event.
    """
    return (keyed_submissions(submissions).groupBy("job_id")
            .agg(F.approx_count_distinct("person_id", rsd).alias("n_candidates"),
                 F.count(F.lit(1)).alias("n_rows")))


# Reference SQL (DuckDB dialect) stating what the funnel jobs return.
_RANK = """CASE submission_type WHEN 'hired' THEN 1 WHEN 'offer' THEN 2
  WHEN 'second_interview' THEN 3 WHEN 'first_interview' THEN 4 WHEN 'recruiter_screen' THEN 5
  WHEN 'applicant' THEN 6 WHEN 'submitted' THEN 7 WHEN 'lead' THEN 8 WHEN 'onhold' THEN 9
  WHEN 'reject' THEN 10 ELSE 11 END"""
_BEST = f"""(SELECT person_id, job_id, submission_type, {_RANK} AS status_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id, job_id
    ORDER BY {_RANK}, submission_type NULLS LAST) AS rn
  FROM submissions WHERE person_id IS NOT NULL AND job_id IS NOT NULL) t WHERE rn = 1)"""

HIRING_FUNNEL_BY_JOB_SQL = f"""
SELECT b.job_id, j.name AS job_name, count(*) AS n_pairs,
  count(*) FILTER (WHERE submission_type = 'hired') AS n_hired,
  count(*) FILTER (WHERE submission_type = 'offer') AS n_offer,
  count(*) FILTER (WHERE submission_type IN ('second_interview', 'first_interview')) AS n_interview,
  count(*) FILTER (WHERE submission_type = 'recruiter_screen') AS n_screen,
  count(*) FILTER (WHERE submission_type IN ('applicant', 'submitted', 'lead')) AS n_early,
  count(*) FILTER (WHERE submission_type = 'onhold') AS n_onhold,
  count(*) FILTER (WHERE submission_type = 'reject') AS n_reject,
  count(*) FILTER (WHERE status_rank = 11) AS n_other
FROM {_BEST} b LEFT JOIN jobs j ON j.id = b.job_id GROUP BY b.job_id, j.name"""

STAGE_REACH_COUNTS_SQL = """
WITH pairs AS (SELECT person_id, job_id, bool_or(submission_type = 'hired') AS hired
               FROM submissions WHERE person_id IS NOT NULL AND job_id IS NOT NULL
               GROUP BY person_id, job_id),
reached AS (SELECT DISTINCT person_id, job_id, submission_type FROM submissions
            WHERE person_id IS NOT NULL AND job_id IS NOT NULL),
statuses AS (SELECT * FROM (VALUES ('hired', 1), ('offer', 2), ('second_interview', 3),
  ('first_interview', 4), ('recruiter_screen', 5), ('applicant', 6), ('submitted', 7),
  ('lead', 8), ('onhold', 9), ('reject', 10)) v(submission_type, status_rank))
SELECT s.submission_type, s.status_rank, count(r.person_id) AS n_pairs,
  count(r.person_id) FILTER (WHERE p.hired) AS n_hired,
  CASE WHEN count(r.person_id) > 0
       THEN (count(r.person_id) FILTER (WHERE p.hired)) / count(r.person_id) END AS hire_rate
FROM statuses s LEFT JOIN reached r ON r.submission_type = s.submission_type
LEFT JOIN pairs p ON p.person_id = r.person_id AND p.job_id = r.job_id
GROUP BY s.submission_type, s.status_rank"""

TIME_TO_HIRE_SQL = """
WITH rows AS (SELECT * FROM submissions
              WHERE person_id IS NOT NULL AND job_id IS NOT NULL AND submitted_at IS NOT NULL),
pairs AS (SELECT person_id, job_id, min(submitted_at) AS first_at,
            min(submitted_at) FILTER (WHERE submission_type = 'hired') AS hired_at
          FROM rows GROUP BY person_id, job_id)
SELECT p.person_id, p.job_id, p.first_at, p.hired_at,
  (epoch_us(p.hired_at) - epoch_us(p.first_at)) / 86400000000.0 AS days,
  count(DISTINCT r.submission_id) FILTER (WHERE r.submitted_at < p.hired_at) AS n_steps
FROM pairs p JOIN rows r ON r.person_id = p.person_id AND r.job_id = p.job_id
WHERE p.hired_at IS NOT NULL
GROUP BY p.person_id, p.job_id, p.first_at, p.hired_at"""

SOURCE_EFFECTIVENESS_SQL = f"""
WITH first AS (SELECT person_id, job_id,
    arg_min_null(source, row(submitted_at IS NULL, submitted_at, submission_id)) AS source
  FROM submissions WHERE person_id IS NOT NULL AND job_id IS NOT NULL GROUP BY person_id, job_id)
SELECT f.source, count(*) AS n_pairs,
  count(*) FILTER (WHERE b.submission_type = 'hired') AS n_hired,
  count(*) FILTER (WHERE b.submission_type = 'reject') AS n_reject,
  (count(*) FILTER (WHERE b.submission_type = 'hired')) / count(*) AS hire_rate
FROM first f JOIN {_BEST} b ON b.person_id = f.person_id AND b.job_id = f.job_id
GROUP BY f.source"""
