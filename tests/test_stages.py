"""Stored stages: JSON record round trips, sliced reads, and fetch/score calls with made-up endpoints."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from hirelens.functions.status import REJECT_FIRST_RANKS
from hirelens.plans import pipeline, reports
from hirelens.plans.documents import extract_documents, fetch_documents
from hirelens.plans.scoring import as_reply_log, send_requests
from hirelens.operators.replies import classify_match_replies
from hirelens.schemas import PREPARED_RECORD
from hirelens.sources.jdbc import connection_settings, slice_predicates
from hirelens.sources.records import read_records, write_records
from hirelens.sources import tables as tb


# Workers unpickle the made-up fetchers and scorers below from their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_prepared_records_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "records")
    back = pipeline.prepare_cohort(spark, sf001, out)
    assert _rows(back) == _rows(reports.prepared_records(spark, sf001))
    n = back.count()
    again = pipeline.prepare_cohort(spark, sf001, out)      # a rerun replaces, never appends
    assert again.count() == n


def test_records_keep_null_empty_and_non_ascii(spark, tmp_path):
    fields = [f.name for f in PREPARED_RECORD.fields]
    row = [1, 2] + ["Zürich – 東京", "", None] + [None] * (len(fields) - 5)
    df = spark.createDataFrame([tuple(row), tuple([3, 4] + ["x"] * (len(fields) - 2))], PREPARED_RECORD)
    write_records(df, str(tmp_path / "lines"))
    assert _rows(read_records(spark, str(tmp_path / "lines"), PREPARED_RECORD)) == _rows(df)
    arr = tmp_path / "array"
    arr.mkdir()
    (arr / "part.json").write_text(json.dumps([r.asDict() for r in df.collect()], ensure_ascii=False),
                                   encoding="utf-8")
    got = read_records(spark, str(arr), PREPARED_RECORD, array_files=True)
    assert _rows(got) == _rows(df)


def _hits(df, preds):
    """Per row, how many slice predicates take it."""
    taken = F.array(*[F.coalesce(F.expr(p), F.lit(False)) for p in preds])
    return df.select(F.size(F.filter(taken, lambda t: t)).alias("hits"))


def test_slices_cover_every_row_once(spark, sf001):
    subs = tb.submissions(spark, sf001)
    lo, hi = subs.agg(F.min("submission_id"), F.max("submission_id")).first()
    for n in (1, 2, 7, 64, 300):
        preds = slice_predicates("submission_id", lo, hi, n)
        assert len(preds) <= n
        counts = {r.hits: r["count"] for r in _hits(subs, preds).groupBy("hits").count().collect()}
        assert counts == {1: subs.count()}, n
    odd = spark.createDataFrame([(None,), (5,), (6,), (100,), (-3,)], "submission_id long")
    for n in (1, 2, 3, 50):
        hits = [r.hits for r in _hits(odd, slice_predicates("submission_id", 5, 6, n)).collect()]
        assert hits == [1] * 5, n


def test_connection_arguments_override_environment():
    env = {"PGHOST": "envhost", "PGPORT": "1111", "PGDATABASE": "envdb", "PGUSER": "u", "PGPASSWORD": "p"}
    conn = connection_settings(host="h", port=5433, dbname="d", env=env)
    assert conn["url"] == "jdbc:postgresql://h:5433/d"
    assert conn["properties"]["user"] == "u" and conn["properties"]["sslmode"] == "require"
    assert connection_settings(env=env)["url"] == "jdbc:postgresql://envhost:1111/envdb"


def fake_fetcher():
    # Made-up downloads: a text CV, a broken document, an HTTP error and a timeout.
    def fetch(url):
        if url.endswith("ok"):
            return 200, "text/plain", "• full-stack\nSQL".encode(), None
        if url.endswith("bad"):
            return 200, "application/pdf", b"\xff\xfe\x00", None
        if url.endswith("404"):
            return 404, None, None, "HTTP 404"
        return None, None, None, "TimeoutError"
    return fetch


def test_fetch_once_per_url_and_extract(spark):
    urls = spark.createDataFrame([("u/ok",), ("u/ok",), ("u/bad",), ("u/404",), ("u/slow",), (None,)], "url string")
    fetched = fetch_documents(urls, fake_fetcher, partitions=3).cache()
    assert fetched.count() == 4
    texts = {r.url: (r.text, r.error) for r in extract_documents(fetched).collect()}
    assert texts["u/ok"] == ("full stack SQL", None)
    assert texts["u/bad"][0] is None and texts["u/bad"][1] == "UnicodeDecodeError"
    assert texts["u/404"] == (None, "HTTP 404")
    assert texts["u/slow"] == (None, "TimeoutError")


def fake_transport():
    # A made-up scorer: echoes the request's name, errors on one pair, fails to connect on another.
    def send(request):
        body = json.loads(request)
        name = body.get("job", {}).get("name") if isinstance(body.get("job"), dict) else None
        if "@@boom@@" in request:
            return 500, "internal error", None
        if "@@down@@" in request:
            return None, None, "ConnectionRefusedError"
        return 200, json.dumps({"results": [{"id": name or "x", "score": 0.5}]}), None
    return send


def test_send_one_call_per_pair(spark):
    reqs = spark.createDataFrame([(1, 1, '{"job": {"name": "a"}}'), (1, 2, '{"x": "@@boom@@"}'),
                                  (2, 1, '{"x": "@@down@@"}')], "person_id long, job_id long, request string")
    sent = send_requests(reqs, fake_transport, partitions=2).cache()
    got = {(r.person_id, r.job_id): (r.http_status, r.error) for r in sent.collect()}
    assert got == {(1, 1): (200, None), (1, 2): (500, None), (2, 1): (None, "ConnectionRefusedError")}
    outcomes = {(r.person_id, r.job_id): r.outcome
                for r in classify_match_replies(as_reply_log(sent)).collect()}
    assert outcomes == {(1, 1): "ok", (1, 2): "malformed"}


def test_score_and_report_with_made_up_scorer(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    result = pipeline.score_and_report(spark, sf0001, out_dir=out, transport_factory=fake_transport,
                                       partitions=4)
    n_pairs = pipeline.prepare_cohort(spark, sf0001, str(tmp_path / "prep")).count()
    rows = result.collect()
    assert len(rows) == n_pairs
    assert all(r.outcome == "ok" and r.n_results == 1 for r in rows)
    scores = spark.read.parquet(f"{out}/scores")
    assert scores.count() == n_pairs
    report = spark.read.text(f"{out}/report")
    assert report.count() > 0


def test_one_ranking_decides_order_and_status(spark, odd_dir):
    records = reports.prepared_records(spark, odd_dir, ranks=REJECT_FIRST_RANKS)
    cohort = reports.reprioritized_cohort(spark, odd_dir)
    assert records.where("submission_type = 'reject'").count() == cohort.where("submission_type = 'reject'").count() > 0


def test_only_the_top_pairs_are_scored(spark, sf0001, tmp_path):
    for name, ranks in (("plain", None), ("reject_first", REJECT_FIRST_RANKS)):
        sent = pipeline.score_pairs(spark, sf0001, str(tmp_path / name), fake_transport, k=7, ranks=ranks)
        top = reports.top_k_cohort(spark, sf0001, 7, ranks)
        enriched = spark.read.parquet(f"{tmp_path}/{name}/enriched")
        status = ["person_id", "job_id", "submission_type"]
        assert _rows(enriched.select(*status)) == _rows(top.select(*status))
        assert _rows(sent.select("person_id", "job_id")) == _rows(top.select("person_id", "job_id"))
        assert sent.count() == 7
