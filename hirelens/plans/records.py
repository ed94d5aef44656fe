"""Request-ready cohort records and their CV enrichment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import clean_text, merge_locations
from hirelens.operators.cohort import best_status_per_pair, people_with_cv, technical_job_names
from hirelens.operators.jobs import clean_job_postings
from hirelens.operators.joins import share_out
from hirelens.functions.status import is_technical
from hirelens.schemas import PREPARED_RECORD_FIELDS

# Job columns renamed to the scoring request's field names.
FIELD_NAMES = {
    "name": "job_name",
    "description": "job_description",
    "add_notes": "notes",
    "skills": "must_have_keyword",
    "nice_to_have_skills": "nice_to_have_keyword",
    "school_names": "education_preferences",
    "experience_years": "experience",
    "prefered_titles": "current_titles",
}


def cohort_links(submissions: DataFrame, jobs: DataFrame, people: DataFrame,
                 ranks: dict | None = None, keywords: list[str] | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """Every cohort pair with its best status and CV link, both cleaned: its record without the job's fields.

    With ``only``, a table of pairs, no other pair is ranked and no other person's link is cleaned.
    """
    if only is not None:
        submissions = submissions.join(only.select("person_id", "job_id"), ["person_id", "job_id"], "left_semi")
        people = people.join(only.select(F.col("person_id").alias("id")), "id", "left_semi")
    best = best_status_per_pair(submissions, ranks).select("person_id", "job_id", "submission_type")
    person_side = people_with_cv(people).select(
        F.col("id").alias("person_id"), clean_text(F.col("cv_url")).alias("cv_url"))
    return (best.join(technical_job_names(jobs, keywords).select("job_id"), "job_id").join(person_side, "person_id")
            .select("person_id", "job_id", "cv_url", clean_text(F.col("submission_type")).alias("submission_type")))


def job_fields(jobs: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """The cleaned, renamed fields that each technical job gives to the records of its pairs."""
    cleaned = clean_job_postings(jobs.where(is_technical(F.col("name"), keywords)))
    return cleaned.select(
        F.col("id").alias("job_id"),
        *[F.col(src).alias(dst) for src, dst in FIELD_NAMES.items()],
        "employment_type",
        merge_locations(F.col("location_preference"), F.col("location")).alias("target_locations"))


def complete_records(links: DataFrame, jobs: DataFrame,
                     attach: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The records of stored ``cohort_links``, with the columns that ``attach`` adds to them.

    Job texts are most of a record and shared by many pairs.  They join last, so
    that each is shuffled once for its job and not once for every pair.
    """
    dealt, fields = share_out(links, job_fields(jobs), "job_id", "person_id")
    rows = attach(dealt) if attach else dealt
    added = [c for c in rows.columns if c not in dealt.columns]
    return rows.join(fields, ["job_id", "_share"]).select(*PREPARED_RECORD_FIELDS, *added)
