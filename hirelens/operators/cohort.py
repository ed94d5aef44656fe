"""The evaluation cohort: each candidate-job pair's best status, filtered and ordered.

A pair's best status is the one with the lowest rank, regardless of when it
was set, so an applicant who is later rejected still counts as an applicant.
The cohort keeps pairs whose job title names a technical role and whose
candidate has a CV link, ordered by rank, raw job title, person and job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.status import best_status_key, is_technical, status_rank
from hirelens.operators.ordering import first_k, with_order_seq

COHORT_ORDER = ["status_rank", "job_name", "person_id", "job_id"]


def keyed_submissions(submissions: DataFrame) -> DataFrame:
    """Submission rows whose person and job keys are both present."""
    return submissions.where(F.col("person_id").isNotNull() & F.col("job_id").isNotNull())


def with_status_rank(submissions: DataFrame, ranks: dict | None = None) -> DataFrame:
    """Every submission row with the numeric rank of its status."""
    return submissions.withColumn("status_rank", status_rank(F.col("submission_type"), ranks))


def best_status_per_pair(submissions: DataFrame, ranks: dict | None = None,
                         distinct_events: bool = False) -> DataFrame:
    """One row per (person_id, job_id): best status, its rank and the pair's row count.

    An aggregate with map-side partial minimums, so only one small row per pair
    and map task crosses the shuffle; each map task sorts its rows for it.  ``distinct_events`` counts distinct
    submission ids instead of rows, so that replayed loads count once.
    """
    rank = status_rank(F.col("submission_type"), ranks)
    count = (F.count_distinct("submission_id") if distinct_events else F.count(F.lit(1)))
    best = (keyed_submissions(submissions)
            .groupBy("person_id", "job_id")
            .agg(F.min(best_status_key(F.col("submission_type"), rank)).alias("_best"),
                 count.alias("n_rows")))
    return best.select(
        "person_id", "job_id",
        F.col("_best.status").alias("submission_type"),
        F.col("_best.rank").alias("status_rank"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def technical_job_names(jobs: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """``(job_id, job_name)`` of jobs whose raw title names a technical role."""
    return (jobs.where(is_technical(F.col("name"), keywords))
                .select(F.col("id").alias("job_id"), F.col("name").alias("job_name")))


def people_with_cv(people: DataFrame) -> DataFrame:
    """People whose CV link is neither null nor ''; whitespace-only links count."""
    return (people.where(F.col("cv_url").isNotNull() & (F.col("cv_url") != ""))
                  .select("id", "cv_url"))


def cohort_pairs(submissions: DataFrame, jobs: DataFrame, people: DataFrame,
                 ranks: dict | None = None, keywords: list[str] | None = None) -> DataFrame:
    """Eligible pairs with best status and raw job title, unordered.

    Pairs are ranked before the joins, so the joins see one row per pair; the
    job and person sides are reduced to keys and the title first.
    """
    best = best_status_per_pair(submissions, ranks).drop("n_rows")
    with_cv = people_with_cv(people).select(F.col("id").alias("person_id"))
    return (best.join(technical_job_names(jobs, keywords), "job_id")
                .join(with_cv, "person_id")
                .select("person_id", "job_id", "job_name", "submission_type", "status_rank"))


def cohort_keys(submissions: DataFrame, jobs: DataFrame, people: DataFrame,
                ranks: dict | None = None, keywords: list[str] | None = None) -> DataFrame:
    """The whole cohort with ``seq`` numbering it in priority order."""
    pairs = cohort_pairs(submissions, jobs, people, ranks, keywords)
    seq = with_order_seq(pairs, [F.col(c) for c in COHORT_ORDER])
    return seq.select("seq", "person_id", "job_id", "job_name", "submission_type", "status_rank")


def top_k_cohort(submissions: DataFrame, jobs: DataFrame, people: DataFrame, k: int = 100,
                 ranks: dict | None = None, keywords: list[str] | None = None) -> DataFrame:
    """The first ``k`` cohort pairs in priority order; a prefix of the top k+1."""
    pairs = cohort_pairs(submissions, jobs, people, ranks, keywords)
    top = first_k(pairs, [F.col(c) for c in COHORT_ORDER], k)
    return top.select("seq", "person_id", "job_id", "job_name", "submission_type", "status_rank")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the cohort queries return; tests compare the Spark jobs against it.
_RANK_SQL = """CASE submission_type WHEN 'hired' THEN 1 WHEN 'offer' THEN 2
  WHEN 'second_interview' THEN 3 WHEN 'first_interview' THEN 4 WHEN 'recruiter_screen' THEN 5
  WHEN 'applicant' THEN 6 WHEN 'submitted' THEN 7 WHEN 'lead' THEN 8 WHEN 'onhold' THEN 9
  WHEN 'reject' THEN 10 ELSE 11 END"""

STATUS_RANK_SQL = f"SELECT submission_id, submission_type, {_RANK_SQL} AS status_rank FROM submissions"

BEST_STATUS_PER_PAIR_SQL = f"""
SELECT person_id, job_id, submission_type, status_rank, n_rows FROM (
  SELECT person_id, job_id, submission_type, {_RANK_SQL} AS status_rank,
    count(*) OVER (PARTITION BY person_id, job_id) AS n_rows,
    row_number() OVER (PARTITION BY person_id, job_id
      ORDER BY {_RANK_SQL}, submission_type NULLS LAST) AS rn
  FROM submissions WHERE person_id IS NOT NULL AND job_id IS NOT NULL) t
WHERE rn = 1"""

_TECH_SQL = " OR ".join(
    f"contains(lower(name), '{k}')" for k in [
        "software", "developer", "frontend", "front end", "backend", "back end", "full stack",
        "application", "web", "java", "python", "ruby", "qa", "devops", "site reliability",
        "ml", "machine learning", "ai", "data engineer", "dataops"])

TECHNICAL_JOBS_SQL = f"SELECT id, name, ({_TECH_SQL}) AS is_technical FROM jobs"

PEOPLE_WITH_CV_SQL = "SELECT id, cv_url FROM people WHERE cv_url IS NOT NULL AND cv_url <> ''"


def _cohort_sql(rank_sql: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY status_rank, job_name, person_id, job_id) AS seq,
  person_id, job_id, job_name, submission_type, status_rank FROM (
  SELECT s.person_id, s.job_id, j.name AS job_name, s.submission_type,
    {rank_sql} AS status_rank,
    row_number() OVER (PARTITION BY s.person_id, s.job_id
      ORDER BY {rank_sql}, s.submission_type NULLS LAST) AS rn
  FROM submissions s JOIN jobs j ON s.job_id = j.id JOIN people p ON s.person_id = p.id
  WHERE ({_TECH_SQL.replace('name', 'j.name')}) AND p.cv_url IS NOT NULL AND p.cv_url <> '') t
WHERE rn = 1"""


COHORT_KEYS_SQL = _cohort_sql(_RANK_SQL)
TOP_K_COHORT_SQL = f"SELECT * FROM ({COHORT_KEYS_SQL}) c WHERE seq <= 100"
REPRIORITIZED_COHORT_SQL = _cohort_sql(_RANK_SQL.replace("'reject' THEN 10", "'reject' THEN 1"))
