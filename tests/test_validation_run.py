"""The validation of the first pairs under a ranking, and taking up a run that broke off."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.replies import logged_replies
from hirelens.plans import pipeline, reports
from hirelens.sources import tables as tb
from hirelens.sources.records import read_records, write_records

PAIR = ["person_id", "job_id"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("table", ["odd_dir", "sf0001"])
def test_rows_follow_the_cohort_and_the_logged_replies(spark, request, table):
    base = request.getfixturevalue(table)
    got = pipeline.validate_top_k(spark, base, k=40).orderBy("seq").collect()
    more = pipeline.validate_top_k(spark, base, k=41).orderBy("seq").collect()
    assert more[:40] == got and len(more) == 41
    cohort = reports.reprioritized_cohort(spark, base).where("seq <= 40").orderBy("seq").collect()
    assert [(r.seq, r.person_id, r.job_id, r.submission_type) for r in got] == [
        (r.seq, r.person_id, r.job_id, r.submission_type) for r in cohort]
    latest = {(r.person_id, r.job_id): (r.outcome, r.top_score) for r in reports.latest_reply_per_pair(spark, base).collect()}
    assert [(r.outcome, r.top_score) for r in got] == [
        latest.get((r.person_id, r.job_id), ("no_reply", None)) for r in got]
    status = {(r.person_id, r.job_id): r.cv_status for r in pipeline.enrich_cv_text(spark, base).collect()}
    assert all(r.cv_status == status[r.person_id, r.job_id] for r in got)


def test_a_broken_run_goes_on_without_calling_again(spark, sf0001, tmp_path, monkeypatch):
    calls = []

    def scorer(requests):
        calls.append(rows(requests.select(*PAIR)))
        return logged_replies(requests, tb.match_replies(spark, sf0001))

    run = lambda k=7: pipeline.validate_top_k(spark, sf0001, str(tmp_path), k, scorer=scorer)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "append_report", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert rows(run()) == rows(pipeline.validate_top_k(spark, sf0001, k=7))
    assert len(calls) == 1 and len(calls[0]) == 7
    with pytest.raises(ValueError):
        run(8)


def test_nan_becomes_null_in_records(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("experience", T.DoubleType())])
    made = spark.createDataFrame([(1, math.nan), (2, 2.5), (3, None)], schema)
    write_records(made, str(tmp_path / "records"))
    assert rows(read_records(spark, str(tmp_path / "records"), schema)) == [(1, None), (2, 2.5), (3, None)]
    lines = spark.read.text(str(tmp_path / "records")).where(F.col("value").contains("NaN"))
    assert lines.count() == 0
