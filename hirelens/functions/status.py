"""Hiring statuses and the technical-title keyword filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hiring statuses from furthest to earliest, with their ranks; any other value,
# null included, ranks 11.  Matching is exact and case-sensitive.
STATUS_RANKS = {
    "hired": 1,
    "offer": 2,
    "second_interview": 3,
    "first_interview": 4,
    "recruiter_screen": 5,
    "applicant": 6,
    "submitted": 7,
    "lead": 8,
    "onhold": 9,
    "reject": 10,
}
OTHER_RANK = 11

# A ranking that reviews the scorer on failures: rejected candidates tie with
# hired ones at the top.
REJECT_FIRST_RANKS = {**STATUS_RANKS, "reject": 1}

# Lower-case substrings of a raw job title that mark a technical role.  They
# match without word boundaries, so "Retail Manager" matches "ai".
TECH_KEYWORDS = [
    "software", "developer", "frontend", "front end", "backend", "back end",
    "full stack", "application", "web", "java", "python", "ruby", "qa", "devops",
    "site reliability", "ml", "machine learning", "ai", "data engineer", "dataops",
]


def status_rank(status: Column, ranks: dict | None = None, other: int = OTHER_RANK) -> Column:
    """Integer rank of a status string under ``ranks`` (default: the hiring order)."""
    ranks = STATUS_RANKS if ranks is None else ranks
    expr = None
    for value, rank in ranks.items():
        cond = status == F.lit(value)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(other)).cast("int")


def best_status_key(status: Column, rank: Column) -> Column:
    """Sort key whose minimum picks a pair's best status.

    Lowest rank first; among equal ranks the smallest status in binary order,
    with null last.
    """
    return F.struct(rank.alias("rank"), status.isNull().alias("is_null"), status.alias("status"))


def is_technical(name: Column, keywords: list[str] | None = None) -> Column:
    """True when the lower-cased raw title contains any keyword; null for a null title."""
    keywords = TECH_KEYWORDS if keywords is None else keywords
    lowered = F.lower(name)
    return reduce(lambda a, b: a | b, [lowered.contains(k) for k in keywords])


def matched_keywords(name: Column, keywords: list[str] | None = None) -> Column:
    """Array of the keywords the lower-cased raw title contains, in keyword order."""
    keywords = TECH_KEYWORDS if keywords is None else keywords
    lowered = F.lower(name)
    return F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: lowered.contains(k))
