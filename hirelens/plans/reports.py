"""Report jobs: each reads the tables under ``base_dir`` and returns one result.

These are the entry points a scheduler calls; every function takes
``(spark, base_dir)`` and returns a DataFrame over the whole tables.  Those that
number rows or compare with overall means run a first pass at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.scripts import script_names
from hirelens.functions.status import REJECT_FIRST_RANKS
from hirelens.operators import cohort as co
from hirelens.operators import cvs, funnel, isotonic, jobs as jb, profile, replies as rp
from hirelens.operators import score_reviews as sr
from hirelens.operators import scorer_comparisons as comparisons
from hirelens.operators import scores as sc
from hirelens.operators import submissions as sb
from hirelens.operators import validation_sets as draws
from hirelens.plans import records
from hirelens.session import run_folder
from hirelens.sources import tables as tb

TOP_K = 100


# -- status events -----------------------------------------------------------

def status_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission row with the numeric rank of its status."""
    return sb.status_ranks(tb.submissions(spark, base_dir))


def best_status_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair's furthest status, regardless of when it was set."""
    return co.best_status_per_pair(tb.submissions(spark, base_dir))


def status_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.status_value_audit(tb.submissions(spark, base_dir))


def late_arriving_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.late_arriving(tb.submissions(spark, base_dir))


def replayed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.replayed(tb.submissions(spark, base_dir))


def orphan_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.orphans(tb.submissions(spark, base_dir), tb.jobs(spark, base_dir),
                      tb.people(spark, base_dir))


def monthly_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.monthly_status_counts(tb.submissions(spark, base_dir))


def pair_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.pair_status_history(tb.submissions(spark, base_dir))


# -- funnel ------------------------------------------------------------------

def hiring_funnel_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.hiring_funnel_by_job(tb.submissions(spark, base_dir), tb.jobs(spark, base_dir))


def stage_reach_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.stage_reach_counts(tb.submissions(spark, base_dir))


def time_to_hire(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.time_to_hire(tb.submissions(spark, base_dir))


def source_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.source_effectiveness(tb.submissions(spark, base_dir))


def distinct_candidates_per_job_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.distinct_candidates_per_job_approx(tb.submissions(spark, base_dir))


# -- cohort ------------------------------------------------------------------

def _three(spark, base_dir):
    return tb.submissions(spark, base_dir), tb.jobs(spark, base_dir), tb.people(spark, base_dir)


def technical_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.technical_jobs(tb.jobs(spark, base_dir))


def people_with_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.people_with_cv(tb.people(spark, base_dir))


def cohort_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eligible pairs in priority order, numbered."""
    return co.cohort_keys(*_three(spark, base_dir))


def top_k_cohort(spark: SparkSession, base_dir: str, k: int = TOP_K, ranks: dict | None = None) -> DataFrame:
    """The K pairs that got furthest among technical jobs with a CV on file; ``ranks`` orders the statuses."""
    return co.top_k_cohort(*_three(spark, base_dir), k=k, ranks=ranks)


def reprioritized_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort with rejected candidates ranked level with hired ones."""
    return co.cohort_keys(*_three(spark, base_dir), ranks=REJECT_FIRST_RANKS)


def balanced_validation_set(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Equally many hired and rejected cohort pairs of every job, with their weights."""
    return draws.balanced_validation_set(co.cohort_pairs(*_three(spark, base_dir)), pair_status_history(spark, base_dir), seed)


def cohort_links(spark: SparkSession, base_dir: str, k: int | None = None, ranks: dict | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """Status and CV link of every cohort pair, of the top ``k`` or of the pairs in ``only``, stored.

    ``ranks`` decides both which status of a pair counts and which pairs come first.
    """
    if k is not None:
        only = top_k_cohort(spark, base_dir, k, ranks)
    links = records.cohort_links(*_three(spark, base_dir), ranks=ranks, only=only)
    path = f"{run_folder(spark, 'cohort_links')}/links"
    links.write.parquet(path)
    return spark.read.parquet(path)


def prepared_records(spark: SparkSession, base_dir: str, k: int | None = None, ranks: dict | None = None,
                     only: DataFrame | None = None) -> DataFrame:
    """The request-ready record of each of the ``cohort_links``, not yet stored."""
    return records.complete_records(cohort_links(spark, base_dir, k, ranks, only), tb.jobs(spark, base_dir))


# -- job postings ------------------------------------------------------------

def clean_job_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.clean_job_postings(tb.jobs(spark, base_dir))


def strip_html_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.strip_html_tags(tb.jobs(spark, base_dir))


def decode_html_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.decode_html_entities(tb.jobs(spark, base_dir))


def unescape_json_slashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.unescape_json_slashes(tb.jobs(spark, base_dir))


def collapse_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.collapse_job_names(tb.jobs(spark, base_dir))


def merge_target_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.target_locations(tb.jobs(spark, base_dir))


def skill_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.skill_demand(tb.jobs(spark, base_dir))


def location_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    s, j, p = _three(spark, base_dir)
    return jb.location_demand(j, co.cohort_pairs(s, j, p))


def title_keyword_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.title_keyword_hits(tb.jobs(spark, base_dir), tb.submissions(spark, base_dir))


def experience_min_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return jb.experience_min_years(tb.jobs(spark, base_dir))


# -- CV documents ------------------------------------------------------------

def latest_cv_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return cvs.latest_cv_per_url(cvs.extract_attempts(tb.cv_files(spark, base_dir)))


def cv_text_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scripts that CVs are written in, those of the international sites included."""
    logs = [cvs.extract_attempts(log(spark, base_dir)) for log in (tb.cv_files, tb.cv_files_intl)]
    return cvs.cv_text_language_mix(logs, script_names(spark))


def cv_fetch_health_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return cvs.cv_fetch_health_by_host(tb.cv_files(spark, base_dir))


def shared_cv_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return cvs.shared_cv_urls(tb.people(spark, base_dir))


def cv_fetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    s, j, p = _three(spark, base_dir)
    return cvs.cv_fetch_worklist(co.cohort_pairs(s, j, p), p,
                                 cvs.extract_attempts(tb.cv_files(spark, base_dir)))


def duplicate_cv_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cvs.duplicate_cv_texts(latest_cv_per_url(spark, base_dir))


def enriched_records(spark: SparkSession, base_dir: str, k: int | None = None, ranks: dict | None = None,
                     only: DataFrame | None = None,
                     attach: Callable[[DataFrame, DataFrame], DataFrame] = cvs.attach_cv_text) -> DataFrame:
    """Prepared records with CV status and text from the download log, not yet stored.

    The texts are stored by link first, so that adaptive execution can split the records
    of a link that many people share.  ``attach`` gives the pairs what they need of
    the texts, by default the whole text.
    """
    path = f"{run_folder(spark, 'enriched_records')}/cv_text_by_url"
    cvs.cv_text_by_clean_url(cvs.extract_attempts(tb.cv_files(spark, base_dir))).write.parquet(path)
    return records.complete_records(cohort_links(spark, base_dir, k, ranks, only), tb.jobs(spark, base_dir),
                                    lambda links: attach(links, spark.read.parquet(path)))


def _records_with_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared records with what their CV text says of the job's skills, without the text."""
    skills = jb.job_skill_keys(tb.jobs(spark, base_dir))
    return enriched_records(spark, base_dir, attach=lambda links, texts: cvs.cv_job_skill_overlap(links, texts, skills))


def cv_job_skill_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records_with_overlap(spark, base_dir).where("cv_status = 'ok'").select(
        "person_id", "job_id", "n_skills", "n_found", "overlap")


# -- replies and scores ------------------------------------------------------

def classify_match_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.classify_match_replies(tb.match_replies(spark, base_dir))


def explode_match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.explode_match_scores(tb.match_replies(spark, base_dir))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.status_transition_counts(tb.submissions(spark, base_dir))


def reply_retry_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.reply_retry_backlog(tb.match_replies(spark, base_dir))


def latest_reply_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.latest_reply_per_pair(tb.match_replies(spark, base_dir))


def reply_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.reply_health_daily(tb.match_replies(spark, base_dir))


def scorer_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.scorer_latency_percentiles(tb.match_replies(spark, base_dir))


def pairs_needing_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    s, j, p = _three(spark, base_dir)
    return rp.pairs_needing_scoring(co.cohort_pairs(s, j, p),
                                    rp.latest_reply_per_pair(tb.match_replies(spark, base_dir)))


def unscored_cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s, j, p = _three(spark, base_dir)
    # Only whether there is a text matters, so none is shuffled.
    attempts = cvs.extract_attempts(tb.cv_files(spark, base_dir)).withColumn("text", F.lit(None).cast("string"))
    return rp.unscored_cohort_report(co.cohort_pairs(s, j, p), cvs.enrich_cv_text(prepared_records(spark, base_dir), attempts),
                                     rp.latest_reply_per_pair(tb.match_replies(spark, base_dir)))


def _scored_pairs(spark, base_dir):
    latest = rp.latest_reply_per_pair(tb.match_replies(spark, base_dir))
    return sc.scored_pairs(latest, co.best_status_per_pair(tb.submissions(spark, base_dir)))


def score_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_by_outcome(_scored_pairs(spark, base_dir))


def score_hire_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_hire_auc(_scored_pairs(spark, base_dir))


def score_to_hire_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of being hired that each score stands for, never falling as scores rise."""
    return isotonic.score_to_hire_probability(_scored_pairs(spark, base_dir))


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.score_calibration(_scored_pairs(spark, base_dir))


def score_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.score_drift_by_month(tb.match_replies(spark, base_dir), best_status_per_pair(spark, base_dir))


def score_repeatability(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.score_repeatability(tb.match_replies(spark, base_dir))


def hires_ranked_below_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.hires_ranked_below_rejects(_scored_pairs(spark, base_dir), pair_status_history(spark, base_dir))


def subscore_hire_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.subscore_hire_separation(tb.match_replies(spark, base_dir), latest_reply_per_pair(spark, base_dir),
                                       best_status_per_pair(spark, base_dir))


def compare_scorer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two versions of the scorer on the pairs that both have scored."""
    return comparisons.compare_scorer_versions(tb.match_replies(spark, base_dir), best_status_per_pair(spark, base_dir))


def later_hires_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well scores foretell hires, among candidates at the same hiring stage."""
    return comparisons.later_hires_by_stage(tb.match_replies(spark, base_dir), tb.submissions(spark, base_dir))


def top_candidates_per_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.top_candidates_per_job(rp.latest_reply_per_pair(tb.match_replies(spark, base_dir)),
                                     co.best_status_per_pair(tb.submissions(spark, base_dir)))


# -- data quality ------------------------------------------------------------

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["submissions", "jobs", "people", "cv_files", "match_replies"]
    return profile.null_profile({n: tb.read_table(spark, base_dir, n) for n in names})


# -- models and similarity ---------------------------------------------------

def near_duplicate_job_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    from hirelens.operators.similarity import near_duplicate_job_postings as near_dups
    return near_dups(tb.jobs(spark, base_dir))


def hire_likelihood_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort pair's modelled chance of being hired, beside the scorer's score."""
    from hirelens.operators.model import hire_likelihood, pair_features
    s, j, p = _three(spark, base_dir)
    latest = rp.latest_reply_per_pair(tb.match_replies(spark, base_dir))
    features = pair_features(_records_with_overlap(spark, base_dir), latest, jb.experience_min_years(j),
                             co.best_status_per_pair(s))
    # Stored, because fitting reads them several times.
    path = f"{run_folder(spark, 'hire_likelihood_model')}/features"
    features.write.parquet(path)
    return hire_likelihood(spark.read.parquet(path))
