"""Calls on record are not repeated, and no host gets too many at once."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelens.plans import merges, pipeline
from hirelens.plans.documents import fetch_by_host, host_schedule
from hirelens.plans.scoring import send_recorded
from hirelens.sources import tables as tb


@pytest.fixture(scope="module")
def urls(spark):
    made_up = [f"http://Big.example/{i}" for i in range(130)] + [f"http://h{i % 7}.example/{i}" for i in range(20)] + ["x", "y", "x"]
    return spark.createDataFrame([(u,) for u in made_up], "url string")


def logging_fetcher(folder, dies_at=None):
    """Note the start and end of each call in a file of its own; die once, at the URL ``dies_at``."""
    def factory():
        def fetch(url):
            if url == dies_at and not os.path.exists(f"{folder}/died"):
                open(f"{folder}/died", "w").close()
                os._exit(1)
            started = time.time()
            time.sleep(0.01)
            with open(f"{folder}/{time.time_ns()}-{os.getpid()}", "w") as note:
                note.write(f"{url} {started} {time.time()}")
            return 200, "text/plain", url.encode(), None
        return fetch
    return factory


def calls(folder):
    return [open(f"{folder}/{name}").read().split(" ") for name in os.listdir(folder) if name != "died"]


def test_waves_are_full_and_few(urls):
    rows = host_schedule(urls, 20).collect()
    assert len(rows) == 152
    per_wave = Counter((r.host, r.wave) for r in rows)
    assert [per_wave["big.example", w] for w in range(1, 9)] == [20] * 6 + [10, 0]
    assert per_wave[None, 1] == 2
    assert len({(r.host, r.wave, r.lane) for r in rows}) == len(rows)


def test_a_host_gets_few_calls_at_once_from_several_tasks(spark, urls, tmp_path):
    fetched = fetch_by_host(host_schedule(urls, 3), f"{tmp_path}/ledger", logging_fetcher(_made(tmp_path / "calls")), 16)
    assert fetched.count() == 152
    big = [(float(a), float(b)) for url, a, b in calls(tmp_path / "calls") if "Big" in url]
    assert len(big) == 130
    assert max(sum(a <= start < b for a, b in big) for start, _ in big) <= 3
    workers = {name.split("-")[1] for name in os.listdir(tmp_path / "calls")}
    assert len(workers) > 1


def test_a_killed_task_and_a_second_run_repeat_no_finished_call(spark, urls, tmp_path):
    """The worker dies midway; local mode does not retry, so the run itself is started again."""
    schedule = host_schedule(urls, 4).checkpoint()
    notes = _made(tmp_path / "calls")
    fetch = lambda: fetch_by_host(schedule, f"file:{tmp_path}/ledger", logging_fetcher(notes, "http://Big.example/77"), 8)
    with pytest.raises(Exception):
        fetch().count()
    finished = len(calls(notes))
    assert 0 < finished < 152
    rows = fetch().collect()
    assert {(r.url, bytes(r.body).decode()) for r in rows} == {(r.url, r.url) for r in schedule.collect()}
    repeated = {url: n for url, n in Counter(url for url, *_ in calls(notes)).items() if n > 1}
    # A call that was under way when the job ended may have had no time to be recorded.
    assert len(repeated) <= 8
    before = len(calls(notes))
    assert fetch().count() == 152 and len(calls(notes)) == before


def test_missing_cvs_reach_the_stored_texts(spark, odd_dir, tmp_path):
    none = tb.cv_files(spark, odd_dir).limit(0)
    answer = lambda due: due.select("url", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"),
                                    F.lit("text/plain").alias("content_type"), F.lit("a - b").cast("binary").alias("body"),
                                    F.lit(None).cast("string").alias("error"))
    got = pipeline.fetch_missing_cvs(spark, odd_dir, none, f"{tmp_path}/texts", fetcher=answer).collect()
    assert got and {(r.text, r.failed, r.http_status) for r in got} == {("a b", False, 200)}
    assert {r.url for r in merges.read_latest_cv(spark, f"{tmp_path}/texts").collect()} == {r.url for r in got}


def _made(folder):
    folder.mkdir()
    return str(folder)


def test_answered_pairs_are_not_sent_again(spark, tmp_path):
    notes = _made(tmp_path / "sent")

    def transport():
        def send(request):
            open(f"{notes}/{request}-{time.time_ns()}", "w").close()
            return (200, '{"results": []}', None) if request != "2" else (None, None, "TimeoutError")
        return send

    requests = lambda n: spark.range(n).selectExpr("id as person_id", "id * 2 as job_id", "string(id) as request")
    first = {r.person_id: r for r in send_recorded(requests(6), f"{tmp_path}/ledger", transport, 3).collect()}
    again = {r.person_id: r for r in send_recorded(requests(9), f"{tmp_path}/ledger", transport, 5).collect()}
    assert len(first) == 6 and len(again) == 9 == len(os.listdir(notes))
    assert all(again[i] == row for i, row in first.items())
    assert first[2].error == "TimeoutError" and first[2].http_status is None
