"""Which scores are out of date, against looking through all downloads of each pair."""

import datetime
import random

from pyspark.sql import functions as F

from hirelens.operators.joins import as_of_join, spread_join
from hirelens.operators.replies import stale_scores
from hirelens.plans import pipeline, reports


def day(n):
    return None if n is None else datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)


def test_latest_event_up_to_a_time(spark):
    """One key holds most rows; times tie, and some rows and events lack a key or a time."""
    rng = random.Random(4)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", None])
    rows = [(i, key(), day(rng.choice([*range(12), None]))) for i in range(1500)]
    events = [(key(), day(rng.randint(0, 12)), i) for i in range(30)]
    found = as_of_join(spark.createDataFrame(rows, "i long, key string, at timestamp"),
                       spark.createDataFrame(events, "key string, time timestamp, id long"),
                       "key", "at", [F.col("time"), F.col("id")], "i").collect()
    got = {r.i: (r.before and r.before.id, r.newest and r.newest.id) for r in found}
    for i, k, at in rows:
        mine = [(time, n) for other, time, n in events if other == k and k is not None]
        before = [e for e in mine if at is not None and e[0] <= at]
        assert got[i] == (max(before)[1] if before else None, max(mine)[1] if mine else None)
    assert len(found) == len(rows)


def test_crowded_keys_lose_and_repeat_nothing(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 7, id) as key")
    table = spark.range(0, 4000, 7).selectExpr("id as key", "explode(array(1, 2)) as copy")
    want = rows.join(table, "key").count()
    joined = spread_join(rows, table, "key", "id")
    assert joined.count() == joined.distinct().count() == want
    assert spread_join(rows, table, "key", "id", "left").select("id").distinct().count() == 4000


def test_flags(spark):
    # Each made-up pair was scored on day 10; downloads are (day, id, digest).
    cases = {1: ([(5, 1, "x"), (12, 2, "y")], True), 2: ([(5, 1, "x"), (12, 2, "x")], False), 3: ([(12, 1, "x")], True),
             4: ([(10, 1, "x")], False), 5: ([(5, 1, "x"), (10, 2, "y"), (10, 3, "z")], False), 6: ([], False),
             7: ([(4, 1, "y"), (5, 2, "x"), (12, 3, "y"), (12, 4, "x")], False)}
    scored = [(i, i, day(10), f"u{i}", day(11 if i == 6 else 10), day(10)) for i in cases]
    downloads = [(f"u{i}", day(d), n, text) for i, (files, _) in cases.items() for d, n, text in files]
    rows = stale_scores(
        spark.createDataFrame(scored, "person_id long, job_id long, scored_at timestamp, cv_url string, "
                                      "job_updated_at timestamp, person_updated_at timestamp"),
        spark.createDataFrame(downloads, "cv_url string, fetched_at timestamp, fetch_id long, digest string")).collect()
    got = {r.person_id: (r.job_changed, r.person_changed, r.cv_changed) for r in rows}
    assert got == {1: (False, False, True), 3: (False, False, True), 6: (True, False, False)}


def test_no_stale_pair_also_lacks_a_score(spark, sf001):
    stale = pipeline.stale_scores(spark, sf001)
    pair = ["person_id", "job_id"]
    assert stale.count() == stale.select(*pair).distinct().count() > 0
    assert stale.join(reports.pairs_needing_scoring(spark, sf001), pair).count() == 0
    assert stale.where("cv_changed").count() > 0
