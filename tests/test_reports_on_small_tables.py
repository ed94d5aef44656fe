"""Reports over small made-up tables, with results worked out by hand."""

import datetime
import json

import pytest

from hirelens import schemas
from hirelens.plans import pipeline, reports
from hirelens.plans.records import complete_records
from hirelens.sources.records import read_records

DAY = datetime.datetime(2025, 3, 1, 12)


def write_table(spark, folder, name, schema, rows):
    """Columns that a row leaves out are null."""
    spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema).write.parquet(
        f"{folder}/{name}.parquet")


def event(number, person, job, status):
    return {"submission_id": number, "person_id": person, "job_id": job, "submission_type": status,
            "submitted_at": DAY, "loaded_at": DAY, "source": "referral"}


def reply(number, person, job, scores, http_status=200, latency=100, days=0):
    body = json.dumps({"results": [{"id": str(person), "score": s} for s in scores]}) if scores is not None else "oops"
    return {"reply_id": number, "person_id": person, "job_id": job, "requested_at": DAY + datetime.timedelta(days),
            "http_status": http_status, "latency_ms": latency, "body": body}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up jobs, candidates, events, downloads and scoring replies."""
    out = str(tmp_path_factory.mktemp("tables"))
    write_table(spark, out, "jobs", schemas.JOBS, [
        {"id": 1, "name": "Java Developer", "skills": "Java, SQL, java,", "location": "Berlin, Remote",
         "experience_years": "2-6 years", "created_at": DAY, "updated_at": DAY},
        {"id": 2, "name": "Cook", "skills": "SQL", "location": "Berlin", "experience_years": "", "created_at": DAY,
         "updated_at": DAY},
        {"id": 3, "name": "DevOps", "experience_years": " 5.5+", "created_at": DAY, "updated_at": DAY}])
    write_table(spark, out, "people", schemas.PEOPLE, [
        {"id": p, "cv_url": url, "created_at": DAY, "updated_at": DAY}
        for p, url in [(1, "http://a/1"), (2, "http://a/2"), (3, "http://a/3"), (4, None), (5, "http://a/3")]])
    write_table(spark, out, "submissions", schemas.SUBMISSIONS, [
        event(1, 1, 1, "hired"), event(2, 2, 1, "reject"), event(3, 3, 1, "lead"), event(4, 4, 1, "hired"),
        event(5, 1, 2, "hired"), event(6, 5, 3, "reject")])
    write_table(spark, out, "cv_files", schemas.CV_FILES, [
        {"fetch_id": 1, "url": "http://a/1", "fetched_at": DAY, "http_status": 200, "body": b"I know JAVA"},
        {"fetch_id": 2, "url": "http://a/2", "fetched_at": DAY, "http_status": 500, "error": "HTTP 500"}])
    write_table(spark, out, "match_replies", schemas.MATCH_REPLIES, [
        reply(1, 1, 1, None), reply(2, 1, 1, [80.0], latency=300, days=1), reply(3, 2, 1, [80.0, 20.0], latency=200),
        reply(4, 3, 1, [100.0]), reply(5, 5, 3, [], http_status=503)])
    return out


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=repr)


def test_job_reports(spark, folder):
    assert rows(reports.skill_demand(spark, folder)) == [("java", 1, 1), ("sql", 2, 1)]
    assert rows(reports.location_demand(spark, folder)) == [("Berlin", 2, 3), ("Remote", 1, 3)]
    hits = {r.keyword: tuple(r)[1:] for r in reports.title_keyword_hits(spark, folder).collect()}
    assert len(hits) == 20 and hits["qa"] == (0, 0, 0)
    assert hits["java"] == (1, 0, 4) and hits["developer"] == (1, 0, 4) and hits["devops"] == (1, 1, 1)
    assert rows(reports.experience_min_years(spark, folder), "id", "min_years") == [(1, 2.0), (2, None), (3, 5.5)]


def test_cv_reports(spark, folder):
    assert rows(reports.cv_fetch_worklist(spark, folder)) == [("http://a/2", 1, 1), ("http://a/3", 2, 0)]
    enriched = pipeline.enrich_cv_text(spark, folder)
    assert rows(enriched, "person_id", "job_id", "cv_status", "cvtext") == [
        (1, 1, "ok", "I know JAVA"), (2, 1, "failed", None), (3, 1, "not_fetched", None), (5, 3, "not_fetched", None)]
    assert rows(reports.cv_job_skill_overlap(spark, folder)) == [(1, 1, 2, 1, 0.5)]


def test_enriching_completes_the_records_once(spark, tmp_path, monkeypatch):
    # Made-up tables with null keys, empty and missing texts, repeated ids and a link that two people share.
    base, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    write_table(spark, base, "jobs", schemas.JOBS, [
        {"id": 1, "name": "Java Developer", "description": "<p>Text</p>", "skills": ""}, {"id": 2, "name": "DevOps"},
        {"id": 2, "name": "DevOps"}, {"id": None, "name": "Developer"}, {"id": 3, "name": None}])
    write_table(spark, base, "people", schemas.PEOPLE, [
        {"id": p, "cv_url": url} for p, url in [(1, "http://a/1 "), (2, "http://a/1"), (3, " "), (3, " "), (None, "http://a/1")]])
    write_table(spark, base, "submissions", schemas.SUBMISSIONS, [
        event(i, person, job, status) for i, (person, job, status) in enumerate(
            (p, j, s) for p in (1, 2, 3, None) for j in (1, 2, 3, None) for s in ("hired", None))])
    write_table(spark, base, "cv_files", schemas.CV_FILES, [
        {"fetch_id": i, "url": url, "fetched_at": DAY, "http_status": 200, "body": b"text"}
        for i, url in enumerate(["http://a/1", " http://a/1", None])])
    completed = []
    monkeypatch.setattr(pipeline, "complete_records", lambda *given: completed.append(1) or complete_records(*given))
    enriched = pipeline.enrich_cv_text(spark, base, out)
    assert len(completed) == 1
    stored = read_records(spark, f"{out}/records", schemas.PREPARED_RECORD)
    assert rows(stored) == rows(reports.prepared_records(spark, base)) and stored.count() == enriched.count() > 0


def test_reply_reports(spark, folder):
    assert rows(reports.pairs_needing_scoring(spark, folder)) == [(5, 3, "empty", 1)]
    assert rows(reports.unscored_cohort_report(spark, folder)) == [(1, 3, 1, 3, 3), (3, 1, 0, 1, 0)]
    first, second = DAY.date(), DAY.date() + datetime.timedelta(1)
    assert rows(reports.reply_health_daily(spark, folder)) == [
        (first, 4, 2, 1, 1, 1, 3, 125.0), (second, 1, 1, 0, 0, 0, 1, 300.0)]
    assert rows(reports.scorer_latency_percentiles(spark, folder)) == [
        (first, 200, 4, 100, 300, 300, 300), (first, 503, 1, 100, 100, 100, 100)]


def test_score_reports(spark, folder):
    assert rows(reports.score_by_outcome(spark, folder), "submission_type", "n_pairs", "median_score") == [
        ("hired", 1, 80.0), ("lead", 1, 100.0), ("reject", 1, 80.0)]
    # The hired pair ties with one other and loses to one.
    assert rows(reports.score_hire_auc(spark, folder)) == [(1, 1, 2, 0.25), (None, 1, 2, 0.25)]
    bands = {r.band: tuple(r)[1:] for r in reports.score_calibration(spark, folder).collect()}
    assert len(bands) == 10 and bands[0] == (0, 0, None, None)
    assert bands[8] == (2, 1, 0.5, 80.0) and bands[9] == (1, 0, 0.0, 100.0)
    assert rows(reports.top_candidates_per_job(spark, folder)) == [
        (1, 1, 3, 100.0, "lead"), (1, 2, 1, 80.0, "hired"), (1, 3, 2, 80.0, "reject")]
