"""Records of cohort pairs: job texts join last, and what is stored or shuffled stays small."""

import pathlib
from collections import Counter

from hirelens.functions.replies import BODIES_AT_A_TIME, reply_parts
from hirelens.operators.cvs import cv_text_by_clean_url
from hirelens.plans import reports
from hirelens.plans.documents import spread_calls
from hirelens.plans.records import cohort_links, complete_records
from hirelens.schemas import JOBS, PEOPLE, SUBMISSIONS
from hirelens.sources.records import write_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_of_a_crowded_job_are_complete(spark, tmp_path):
    links = [(person, 1 if person % 10 else 2, f"http://cv/{person}", "hired") for person in range(3000)]
    spark.createDataFrame(links, "person_id long, job_id long, cv_url string, submission_type string").write.parquet(
        f"{tmp_path}/links")
    job = {name: None for name in JOBS.fieldNames()}
    jobs = spark.createDataFrame([{**job, "id": i, "name": f"Developer {i}", "description": f"<p>Text {i}</p>"}
                                  for i in (1, 2, 3)], JOBS)
    records = complete_records(spark.read.parquet(f"{tmp_path}/links"), jobs, lambda rows: rows.withColumn("cvtext", rows.cv_url))
    got = {(r.person_id, r.job_id, r.cvtext, r.submission_type, r.job_description) for r in records.collect()}
    assert got == {(person, job, url, status, f"Text {job}") for person, job, url, status in links}
    assert records.count() == len(links)


def test_pairs_that_nobody_asked_for_are_not_ranked(spark):
    rows = lambda schema, *given: spark.createDataFrame([{**dict.fromkeys(schema.fieldNames()), **row} for row in given], schema)
    events = [{"person_id": person, "job_id": 1, "submission_type": status}
              for person in (1, 2, None) for status in ("reject", "hired", "lead")]
    tables = (rows(SUBMISSIONS, *events), rows(JOBS, {"id": 1, "name": "Developer"}),
              rows(PEOPLE, *[{"id": person, "cv_url": f"http://cv/{person}"} for person in (1, 2)]))
    asked = spark.createDataFrame([(2, 1), (2, 1), (3, 1), (None, 1)], "person_id long, job_id long")
    links = cohort_links(*tables, only=asked)
    assert [tuple(row) for row in links.collect()] == [(2, 1, "http://cv/2", "hired")]
    # Inputs are printed below what is made of them.
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_records_that_repeat_a_text_take_little_room(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(500))
    write_records(spark.range(2000).selectExpr("id", f"'{text}' AS job_description"), f"{tmp_path}/records")
    written = sum(path.stat().st_size for path in pathlib.Path(f"{tmp_path}/records").glob("part-*"))
    assert written < 2000 * len(text) / 10


def test_requests_are_dealt_without_sorting_them(spark):
    requests = spark.range(1000).selectExpr("id AS person_id", "id AS job_id", "repeat('x', 100) AS request")
    dealt = spread_calls(requests, None, "person_id", "job_id")
    assert dealt.count() == 1000 and "RoundRobin" not in _plan(dealt)


def test_requests_of_a_job_stay_together_but_a_crowded_job_is_split(spark):
    requests = spark.range(2000).selectExpr("id AS person_id", "if(id % 2 = 0, 0, id % 19 + 1) AS job_id", "'x' AS request")
    dealt = spread_calls(requests, 20, "job_id", "person_id").selectExpr("spark_partition_id() AS task", "job_id").collect()
    calls = Counter(row.task for row in dealt)
    assert len(dealt) == 2000 and max(calls.values()) <= 200
    assert len({(row.task, row.job_id) for row in dealt}) <= 20 + 20


def test_only_the_asked_links_get_their_texts(spark):
    attempts = spark.createDataFrame([(1, "http://a ", 1, "old"), (2, "http://a", 2, "new"), (3, "http://b", 1, "other")],
                                     "fetch_id long, url string, fetched_at long, text string").selectExpr("*", "false AS failed")
    links = spark.createDataFrame([("http://a",), ("http://a",), ("http://c",)], "cv_url string")
    assert [tuple(r) for r in cv_text_by_clean_url(attempts, links).collect()] == [("http://a", "new", False)]


def test_the_model_is_fitted_to_stored_features(spark, sf0001):
    files = reports.hire_likelihood_model(spark, sf0001).inputFiles()
    assert files and all("/hire_likelihood_model/" in name for name in files)


def test_replies_parsed_in_pieces_keep_their_order(spark):
    n = 2 * BODIES_AT_A_TIME + 1
    bodies = spark.range(0, n, 1, 1).selectExpr("id", """concat('{"results": [{"id": "', id, '"}]}') AS body""")
    parts = bodies.select("id", reply_parts(bodies.body).alias("p")).selectExpr("id", "p.results[0].id AS found").collect()
    assert len(parts) == n and all(str(r.id) == r.found for r in parts)
