"""Score reviews against brute force over small made-up replies and statuses."""

import datetime
import json
import random
from collections import defaultdict
from statistics import mean

import pytest

from hirelens.operators import score_reviews as sr
from hirelens.operators.replies import latest_reply_per_pair

rng = random.Random(11)
START = datetime.datetime(2025, 1, 5, tzinfo=datetime.timezone.utc)
BEST = {(p, j): rng.choice(["hired", "reject", "offer"]) for p in range(12) for j in range(3)}
REPLIES = [(i, rng.randrange(12), rng.randrange(3), START + datetime.timedelta(days=rng.randrange(90)), 200,
            rng.choice([0, 10, 20, 35.5, None]), rng.random()) for i in range(300)]


@pytest.fixture(scope="module")
def tables(spark):
    body = lambda score, sure: json.dumps({"results": [{"score": score, "consistency": sure, "detailed_scoring": {
        "skills": score, "school": "x", "years": str(sure)}}]})
    replies = spark.createDataFrame([(i, p, j, t, s, body(score, sure), 5) for i, p, j, t, s, score, sure in REPLIES],
                                    "reply_id long, person_id long, job_id long, requested_at timestamp, http_status int, body string, latency_ms int")
    best = spark.createDataFrame([(p, j, s, 1) for (p, j), s in BEST.items()],
                                 "person_id long, job_id long, submission_type string, status_rank int")
    return replies, best


def test_drift(tables):
    latest = {}
    for i, p, j, t, _, score, _ in sorted(REPLIES, key=lambda r: (r[3], r[0])):
        latest[p, j, t.date().replace(day=1)] = score
    rows = [(p, j, m, s) for (p, j, m), s in latest.items() if s is not None]
    job = {k: mean(s for _, j, _, s in rows if j == k) for k in range(3)}
    got = {r.month: r for r in sr.score_drift_by_month(*tables).collect()}
    assert got.keys() == {m for _, _, m, _ in rows}
    for month, row in got.items():
        own = [r for r in rows if r[2] == month]
        assert row.n_pairs == len(own)
        assert row.mean_score == pytest.approx(mean(r[3] for r in own))
        assert row.adjusted_score == pytest.approx(mean(r[3] - job[r[1]] for r in own) + mean(r[3] for r in rows))
        assert row.hire_rate == pytest.approx(mean(BEST[r[0], r[1]] == "hired" for r in own))


def test_repeatability(tables):
    scores = defaultdict(list)
    for _, p, j, _, _, score, sure in REPLIES:
        if score is not None:
            scores[p, j].append((score, sure))
    got = {(r.person_id, r.job_id): r for r in sr.score_repeatability(tables[0]).collect()}
    assert got.keys() == {k for k, v in scores.items() if len(v) > 1}
    for key, row in got.items():
        values = [s for s, _ in scores[key]]
        assert (row.n_scores, row.spread) == (len(values), max(values) - min(values))
        assert row.stated_consistency == pytest.approx(mean(c for _, c in scores[key]))


def test_misjudged_hires_and_subscores(spark, tables):
    replies, best = tables
    pairs = [(p, j, float(rng.randrange(5)), s) for (p, j), s in BEST.items()]
    table = spark.createDataFrame(pairs, "person_id long, job_id long, top_score double, submission_type string")
    history = spark.createDataFrame([(p, j, "reject" if s != "offer" else s) for p, j, _, s in pairs],
                                    "person_id long, job_id long, latest_status string")
    got = {(r.person_id, r.job_id): (r.n_rejects, r.n_above) for r in sr.hires_ranked_below_rejects(table, history).collect()}
    want = {}
    for p, j, score, status in pairs:
        rejects = [x for _, k, x, s in pairs if k == j and s == "reject"]
        if status == "hired" and any(x > score for x in rejects):
            want[p, j] = len(rejects), sum(x > score for x in rejects)
    assert got == want
    latest = replies.select("person_id", "job_id", "reply_id")
    parts = {r.category: r for r in sr.subscore_hire_separation(replies, latest, best).collect()}
    assert parts.keys() == {"skills", "years"}
    good, rest = ([c for _, p, j, _, _, _, c in REPLIES if (BEST[p, j] == "hired") == hired] for hired in (True, False))
    assert parts["years"].auc == pytest.approx(mean((g > r) + (g == r) / 2 for g in good for r in rest))
    assert (parts["years"].n_hired, parts["years"].n_other) == (len(good), len(rest))


def test_subscores_are_counted_once_also_where_rows_are_odd(spark):
    # Made-up answers: numbers as text, values that are no finite number, names that repeat, and no details at all.
    details = ['{"a": 1, "b": "2.5"}', '{"a": 3, "a": 4, "b": null, "A ": -1}', '{"a": "1e400", "b": NaN, "c": "", "": 7}',
               '{"a": 1}', 'null', '[1]', '"a"', '{"a": 5}', '{"a": 6}']
    statuses = ["hired", None, "hired", "reject", "hired", "hired", "hired", "hired", "hired"]
    replies = spark.createDataFrame([(i, i, 1, f'{{"results": [{{"detailed_scoring": {d}}}]}}') for i, d in enumerate(details)],
                                    "reply_id long, person_id long, job_id long, body string")
    latest = replies.select("person_id", "job_id", "reply_id").where("person_id != 7")
    best = spark.createDataFrame([(i, 1, s) for i, s in enumerate(statuses) if i != 8] + [(None, 1, "hired")],
                                 "person_id long, job_id long, submission_type string")
    parts = sr.subscore_hire_separation(replies, latest, best)
    assert "ArrowEvalPython" not in parts._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in parts.collect()} == {
        ("a", 1, 2, 1.0, 2.5, 0.25), ("b", 1, 0, 2.5, None, None), ("A ", 0, 1, None, -1.0, None), ("", 1, 0, 7.0, None, None)}
    assert sr.subscore_hire_separation(replies, latest.where("false"), best).collect() == []


def test_the_latest_replies_are_found_without_parsing_any(spark):
    # Made-up calls: equal times, a missing time, missing keys, a row that comes twice and a body that is no JSON.
    ok = '{"results": [{"score": 5}]}'
    calls = [(1, 1, 1, 10, ok), (2, 1, 1, 10, "oops"), (3, 1, 1, None, ok), (4, None, 1, 1, ok), (5, None, 1, 2, ""),
             (6, 2, None, None, ok), (7, 3, 1, 3, ok), (7, 3, 1, 3, ok)]
    replies = spark.createDataFrame(calls, "reply_id long, person_id long, job_id long, requested_at long, body string")
    latest = latest_reply_per_pair(replies)
    assert {tuple(row) for row in latest.collect()} == {
        (1, 1, 2, "malformed", 0, None, 3, 2), (None, 1, 5, "malformed", 0, None, 2, 1), (2, None, 6, "ok", 1, 5.0, 1, 1),
        (3, 1, 7, "ok", 1, 5.0, 2, 2)}
    ids = latest.select("person_id", "job_id", "reply_id")
    assert "ArrowEvalPython" not in ids._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in ids.collect()} == {(1, 1, 2), (None, 1, 5), (2, None, 6), (3, 1, 7)}
