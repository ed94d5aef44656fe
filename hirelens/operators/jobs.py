"""Job postings: cleaning to one-line text, locations, skills, keywords, experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.status import TECH_KEYWORDS, is_technical, matched_keywords
from hirelens.functions.text import (
    clean_text, collapse_whitespace, decode_entities, first_number, merge_locations,
    split_list, strip_tags, unescape_slashes,
)
from hirelens.schemas import JOB_TEXT_COLUMNS


def technical_jobs(jobs: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Every job with a flag for a technical raw title (null title gives null)."""
    return jobs.select("id", "name", is_technical(F.col("name"), keywords).alias("is_technical"))


def clean_job_postings(jobs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every text field of every posting as one-line plain text; null stays null.

    Cleaning runs once per posting, before postings are joined to pairs, so a
    job shared by many pairs is cleaned once.
    """
    columns = JOB_TEXT_COLUMNS if columns is None else columns
    return jobs.select("id", *[clean_text(F.col(c)).alias(c) for c in columns])


def strip_html_tags(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", strip_tags(F.col("description")).alias("text"))


def decode_html_entities(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", decode_entities(F.col("description")).alias("text"))


def unescape_json_slashes(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", unescape_slashes(F.col("skills")).alias("skills"),
                       unescape_slashes(F.col("add_notes")).alias("add_notes"))


def collapse_job_names(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", collapse_whitespace(F.col("name")).alias("name_clean"))


def target_locations(jobs: DataFrame) -> DataFrame:
    """Each job's cleaned preferred and actual places merged into one comma list."""
    return jobs.select("id", merge_locations(clean_text(F.col("location_preference")),
                                             clean_text(F.col("location"))).alias("target_locations"))


def job_skill_keys(jobs: DataFrame) -> DataFrame:
    """``(job_id, skills)``: the distinct lower-cased cleaned required skills of each job."""
    keys = F.array_distinct(F.transform(split_list(clean_text(F.col("skills"))), F.lower))
    return jobs.select(F.col("id").alias("job_id"), keys.alias("skills"))


def skill_demand(jobs: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Per skill: postings requiring it, and how many of them are technical."""
    keyed = jobs.select(F.col("id").alias("job_id"),
                        F.coalesce(is_technical(F.col("name"), keywords), F.lit(False)).alias("_tech"),
                        F.array_distinct(F.transform(split_list(clean_text(F.col("skills"))),
                                                     F.lower)).alias("_skills"))
    exploded = keyed.select("_tech", F.explode("_skills").alias("skill"))
    return exploded.groupBy("skill").agg(F.count(F.lit(1)).alias("n_jobs"),
                                         F.count(F.when(F.col("_tech"), True)).alias("n_tech_jobs"))


def location_demand(jobs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per target place: jobs holding it and cohort pairs of those jobs."""
    parts = F.array_distinct(F.filter(F.split(F.col("target_locations"), ", "), lambda p: p != ""))
    places = (target_locations(jobs)
              .select(F.col("id").alias("job_id"), F.explode(parts).alias("location")))
    pairs_per_job = cohort.groupBy("job_id").agg(F.count(F.lit(1)).alias("_pairs"))
    return (places.join(pairs_per_job, "job_id", "left")
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.coalesce(F.sum("_pairs"), F.lit(0)).cast("bigint").alias("n_cohort_pairs")))


def title_keyword_hits(jobs: DataFrame, submissions: DataFrame,
                       keywords: list[str] | None = None) -> DataFrame:
    """Per keyword: jobs it lets through, jobs it alone lets through, and their rows."""
    keywords = TECH_KEYWORDS if keywords is None else keywords
    spark = jobs.sparkSession
    hits = jobs.select(F.col("id").alias("job_id"),
                       matched_keywords(F.col("name"), keywords).alias("_kw"))
    hits = hits.where(F.size("_kw") > 0)
    rows_per_job = submissions.where(F.col("job_id").isNotNull()).groupBy("job_id") \
        .agg(F.count(F.lit(1)).alias("_rows"))
    per_kw = (hits.join(rows_per_job, "job_id", "left")
              .select(F.explode("_kw").alias("keyword"), (F.size("_kw") == 1).alias("_only"),
                      F.coalesce(F.col("_rows"), F.lit(0)).alias("_rows"))
              .groupBy("keyword")
              .agg(F.count(F.lit(1)).alias("n_jobs"),
                   F.count(F.when(F.col("_only"), True)).alias("n_only"),
                   F.sum("_rows").cast("bigint").alias("n_submissions")))
    all_keywords = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return (all_keywords.join(per_kw, "keyword", "left")
            .select("keyword",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_jobs", "n_only", "n_submissions")]))


def experience_min_years(jobs: DataFrame) -> DataFrame:
    """The first number in each job's experience text, as a double."""
    return jobs.select("id", F.col("experience_years").alias("raw"),
                       first_number(F.col("experience_years")).alias("min_years"))
