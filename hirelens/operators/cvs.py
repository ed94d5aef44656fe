"""CV documents: text extraction from the download log, current text per URL,
download health, shared links, the fetch worklist and CV enrichment of records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.scripts import main_script
from hirelens.functions.text import clean_text, normalize_cv_text, trim_whitespace


def attempt_succeeded(http_status="http_status", error="error", body="body"):
    """A download succeeded: HTTP 200, no error, a body, and the body is valid UTF-8."""
    return (F.coalesce(F.col(http_status) == 200, F.lit(False))
            & F.col(error).isNull() & F.col(body).isNotNull()
            & F.coalesce(F.is_valid_utf8(F.col(body).cast("string")), F.lit(False)))


def extract_attempts(cv_files: DataFrame) -> DataFrame:
    """Every download attempt with its normalised text, or a failure flag.

    Bodies are decoded and normalised by native expressions, per attempt, in
    the scan stage; no shuffle is involved.
    """
    ok = attempt_succeeded()
    return cv_files.select(
        "fetch_id", "url", "fetched_at",
        F.when(ok, normalize_cv_text(F.col("body").cast("string"))).alias("text"),
        (~ok).alias("failed"))


def extract_cv_text(cv_files: DataFrame) -> DataFrame:
    return extract_attempts(cv_files).select("fetch_id", "url", "text", "failed")


def _latest_by(attempts: DataFrame, key: str) -> DataFrame:
    order = F.struct("fetched_at", "fetch_id")
    return attempts.groupBy(key).agg(
        F.max_by(F.struct("text", "failed", "fetched_at"), order).alias("_last"),
        F.count(F.lit(1)).alias("n_attempts"))


def latest_cv_per_url(attempts: DataFrame) -> DataFrame:
    """Per stored URL: the outcome of its latest attempt (ties to the larger fetch_id)."""
    latest = _latest_by(attempts, "url")
    return latest.select("url", F.col("_last.text").alias("text"),
                         F.col("_last.failed").alias("failed"), "n_attempts",
                         F.col("_last.fetched_at").alias("last_fetched_at"))


def cv_text_language_mix(logs: list[DataFrame], scripts: list[str]) -> DataFrame:
    """How many current CV texts are written in each script, over several tables of attempts.

    Only the name of a text's script is shuffled.  A URL in two logs counts once for each.
    """
    current = [latest_cv_per_url(log.withColumn("text", main_script(F.col("text"), scripts))).where("not failed").select("text")
               for log in logs]
    counts = reduce(DataFrame.unionAll, current).groupBy(F.col("text").alias("script")).agg(F.count(F.lit(1)).alias("n_texts"))
    # One row per script, so a single window is small.
    return counts.withColumn("share", F.col("n_texts") / F.sum("n_texts").over(Window.partitionBy()))


def url_host(url):
    """Lower-cased host between '://' and the next '/', '?' or end; null without '://'."""
    trimmed = trim_whitespace(url)
    return F.when(trimmed.contains("://"),
                  F.lower(F.regexp_extract(trimmed, r"://([^/?]*)", 1)))


def cv_fetch_health_by_host(cv_files: DataFrame) -> DataFrame:
    status = F.col("http_status")
    return (cv_files.groupBy(url_host(F.col("url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count(F.when(attempt_succeeded(), True)).alias("n_ok"),
                 F.count(F.when(status.isNotNull() & (status != 200), True)).alias("n_http_error"),
                 F.count(F.when(status.isNull(), True)).alias("n_no_reply"),
                 F.count_distinct("url").alias("n_urls")))


def shared_cv_urls(people: DataFrame) -> DataFrame:
    """Trimmed CV links held by two or more people, with their ids ascending.

    The id list is the output itself; it is built from map-side partial lists,
    so the shuffle carries one partial list per link and task.
    """
    url = trim_whitespace(F.col("cv_url"))
    held = people.select(url.alias("url"), "id").where(F.col("url").isNotNull() & (F.col("url") != ""))
    return (held.groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_people"), F.collect_list("id").alias("_ids"))
            .where(F.col("n_people") >= 2)
            .select("url", "n_people", F.sort_array("_ids").alias("person_ids")))


def cv_fetch_worklist(cohort: DataFrame, people: DataFrame, attempts: DataFrame) -> DataFrame:
    """Cohort CV links with no successful download yet, with people and failure counts."""
    persons = cohort.select("person_id").distinct()
    urls = (people.select(F.col("id").alias("person_id"), F.col("cv_url").alias("url"))
            .join(persons, "person_id")
            .where(F.col("url").isNotNull() & (trim_whitespace(F.col("url")) != "")))
    per_url = urls.groupBy("url").agg(F.count_distinct("person_id").alias("n_people"))
    tried = attempts.groupBy("url").agg(
        F.count(F.when(~F.col("failed"), True)).alias("_ok"),
        F.count(F.when(F.col("failed"), True)).alias("_failed"))
    return (per_url.join(tried, "url", "left")
            .where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("url", "n_people", F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint").alias("n_failed")))


def duplicate_cv_texts(latest: DataFrame) -> DataFrame:
    """Distinct non-empty current texts held by two or more URLs; only digests of texts are shuffled."""
    usable = latest.where(~F.col("failed") & (F.col("text") != ""))
    return (usable.groupBy(F.sha2("text", 256).alias("_digest"), F.length("text").alias("text_length"))
            .agg(F.count(F.lit(1)).alias("n_urls"), F.collect_list("url").alias("_urls"))
            .where(F.col("n_urls") >= 2)
            .select("text_length", "n_urls", F.sort_array("_urls").alias("urls")))


def cv_text_by_clean_url(attempts: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Per cleaned URL, or each of those in ``links``: the latest attempt's text and failure flag."""
    keyed = attempts.withColumn("cv_url", clean_text(F.col("url")))
    if links is not None:
        keyed = keyed.join(links.select("cv_url"), "cv_url", "left_semi")
    latest = _latest_by(keyed, "cv_url")
    return latest.select("cv_url", F.col("_last.text").alias("_text"),
                         F.col("_last.failed").alias("_failed"))


def enrich_cv_text(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Records with the text of the latest download of their link; see ``attach_cv_text``."""
    return attach_cv_text(records, cv_text_by_clean_url(attempts))


def attach_cv_text(records: DataFrame, by_url: DataFrame) -> DataFrame:
    """Records with ``cv_status`` and ``cvtext``; every record is kept.

    ``no_url`` for a null or '' link, ``not_fetched`` when no attempt matches
    the cleaned link, else ``ok`` or ``failed`` by the latest attempt.
    """
    joined = records.join(by_url, "cv_url", "left")
    url = F.col("cv_url")
    status = (F.when(url.isNull() | (url == ""), "no_url")
              .when(F.col("_failed").isNull(), "not_fetched")
              .when(F.col("_failed"), "failed")
              .otherwise("ok"))
    out = joined.withColumn("cv_status", status)
    return (out.withColumn("cvtext", F.when(F.col("cv_status") == "ok", F.col("_text")))
               .drop("_text", "_failed")
               .select(*records.columns, "cv_status", "cvtext"))


def cv_job_skill_overlap(pairs: DataFrame, by_url: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Pairs with ``cv_status``, the length of their CV text and the share of the job's required skills it names.

    Every pair is kept; the counts and the share are null without a text.  Skills
    join before texts do and texts are dropped at once, so that a text is
    shuffled for its link and not for every pair.
    """
    matched = attach_cv_text(pairs.join(job_skills.withColumnRenamed("skills", "_skills"), "job_id", "left"), by_url)
    ok = F.col("cv_status") == "ok"
    skills = F.coalesce(F.col("_skills"), F.array().cast("array<string>"))
    # An array of one text, so that it is lower-cased once and not for every skill.
    found = F.transform(F.array(F.lower("cvtext")), lambda text: F.size(F.filter(skills, lambda s: text.contains(s))))[0]
    counted = matched.select(
        *pairs.columns, "cv_status", F.length("cvtext").alias("cv_length"),
        F.when(ok, F.size(skills)).cast("int").alias("n_skills"),
        F.when(ok, found).cast("int").alias("n_found"))
    return counted.withColumn("overlap", F.when(F.col("n_skills") > 0, F.col("n_found") / F.col("n_skills")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the download-log reports return; tests compare the Spark jobs against it.
_WS = (r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")


def _trimmed_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


_TRIMMED_URL = _trimmed_sql("url")
_TRIMMED_CV_URL = _trimmed_sql("cv_url")
_SUCCEEDED = ("(coalesce(http_status = 200, false) AND error IS NULL AND body IS NOT NULL "
              "AND try(decode(body)) IS NOT NULL)")

LATEST_CV_PER_URL_SQL = f"""
SELECT url, arg_max({_SUCCEEDED} IS FALSE, row(fetched_at, fetch_id)) AS failed,
  count(*) AS n_attempts, max(fetched_at) AS last_fetched_at
FROM cv_files GROUP BY url"""

CV_FETCH_HEALTH_BY_HOST_SQL = f"""
SELECT CASE WHEN {_TRIMMED_URL} LIKE '%://%'
            THEN lower(regexp_extract({_TRIMMED_URL}, '://([^/?]*)', 1)) END AS host,
  count(*) AS n_attempts, count(*) FILTER (WHERE {_SUCCEEDED}) AS n_ok,
  count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS n_http_error,
  count(*) FILTER (WHERE http_status IS NULL) AS n_no_reply, count(DISTINCT url) AS n_urls
FROM cv_files GROUP BY 1"""

SHARED_CV_URLS_SQL = f"""
SELECT {_TRIMMED_CV_URL} AS url, count(*) AS n_people,
  list_sort(list(id)) AS person_ids
FROM people WHERE cv_url IS NOT NULL AND {_TRIMMED_CV_URL} <> ''
GROUP BY 1 HAVING count(*) >= 2"""
