"""The nested scoring request of one enriched record, as JSON with no null anywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCING_FIELDS = ["must_have_keyword", "nice_to_have_keyword", "target_locations",
                   "education_preferences", "target_schools", "experience", "current_titles",
                   "target_companies", "employment_type"]
# Fields the scorer accepts that the recruiting tables do not hold; sent as ''.
ALWAYS_EMPTY = {"target_schools", "target_companies"}


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def match_request() -> Column:
    """Request JSON built from the record columns; every null becomes ''.

    The pair key is not part of the body; it travels beside it.
    """
    sourcing = F.struct(*[(F.lit("") if f in ALWAYS_EMPTY else _text(f)).alias(f)
                          for f in SOURCING_FIELDS])
    resume = F.struct(_text("person_id").alias("id"), _text("cv_url").alias("url"),
                      _text("cvtext").alias("resume_text"))
    body = F.struct(_text("job_description").alias("job_description"), _text("notes").alias("notes"),
                    sourcing.alias("sourcing_requirements"),
                    F.array(resume).alias("resume_service_urls"))
    return F.to_json(body)
