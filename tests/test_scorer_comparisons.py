"""Comparisons of scorer releases and stages, against counting all couples of made-up pairs."""

import datetime
import json
import random
from itertools import combinations
from statistics import mean

import pytest

from hirelens.operators import scorer_comparisons as sc

rng = random.Random(5)
START = datetime.datetime(2025, 1, 5, tzinfo=datetime.timezone.utc)
day = lambda n: None if n is None else START + datetime.timedelta(days=n)
VERSIONS = ["m-1", "m-2", "m-10", None, 7]
REPLIES = [(i, rng.randrange(25), rng.randrange(3), rng.randrange(30), rng.choice(VERSIONS),
            rng.choice([0, 10, 20, 35.5, None, "1e999", "bad"])) for i in range(900)]
EVENTS = [(i, rng.randrange(27), rng.randrange(3), rng.choice(["hired", "offer", "reject", "no", None]),
           rng.choice([*range(30), None])) for i in range(120)]


@pytest.fixture(scope="module")
def replies(spark):
    def body(version, score):
        if score == "bad":
            return json.dumps({"model_version": version, "results": None})
        return json.dumps({"results": [{"score": score}], **({} if version is None else {"model_version": version})})
    return spark.createDataFrame([(i, p, j, day(d), 200, body(v, s), 5) for i, p, j, d, v, s in REPLIES],
                                 "reply_id long, person_id long, job_id long, requested_at timestamp, http_status int, "
                                 "body string, latency_ms int")


def auc(hired, other):
    wins = [(a > b) + (a == b) / 2 for a in hired for b in other]
    return pytest.approx(mean(wins)) if wins else None


def average(values):
    return pytest.approx(mean(values)) if values else None


def test_versions_are_compared_on_common_pairs(spark, replies):
    best = {(p, j): rng.choice(["hired", "reject", None]) for p in range(22) for j in range(3)}
    latest = {}
    for i, p, j, d, v, s in sorted(REPLIES, key=lambda r: (r[3], r[0])):
        if s != "bad":
            latest[v if isinstance(v, str) else "", p, j] = s
    scores = {k: s for k, s in latest.items() if isinstance(s, (int, float)) and k[1:] in best}
    want = {}
    for a, b in combinations(sorted({k[0] for k in scores}), 2):
        common = [pair for pair in best if (a, *pair) in scores and (b, *pair) in scores]
        side = lambda v, hired: [scores[v, *pair] for pair in common if (best[pair] == "hired") == hired]
        want[a, b] = (len(common), len(side(a, True)), average(side(a, True) + side(a, False)),
                      average(side(b, True) + side(b, False)), auc(side(a, True), side(a, False)), auc(side(b, True), side(b, False)))
    table = spark.createDataFrame([(*pair, s) for pair, s in best.items()], "person_id long, job_id long, submission_type string")
    got = {(r.version_a, r.version_b): tuple(r)[2:] for r in sc.compare_scorer_versions(replies, table).collect()}
    assert got == want and len(want) == 6


def test_only_hires_after_the_score_count(spark, replies):
    first = {}
    for i, p, j, d, _, s in sorted(REPLIES, key=lambda r: (r[3], r[0])):
        if isinstance(s, (int, float)):
            first.setdefault((p, j), (d, s))
    groups = {}
    for pair, (asked, score) in first.items():
        mine = [(d, i, t) for i, p, j, t, d in EVENTS if (p, j) == pair and d is not None]
        known = sorted(e for e in mine if e[0] <= asked)
        if mine and "hired" not in [t for *_, t in known]:
            later = any(t == "hired" and d > asked for d, _, t in mine)
            groups.setdefault(known[-1][2] if known else "no_event", {True: [], False: []})[later].append(score)
    events = spark.createDataFrame([(i, p, j, t, day(d)) for i, p, j, t, d in EVENTS + EVENTS[:20]],
                                   "submission_id long, person_id long, job_id long, submission_type string, submitted_at timestamp")
    got = {r.stage: tuple(r)[1:] for r in sc.later_hires_by_stage(replies, events).collect()}
    assert got == {stage: (len(g[True] + g[False]), len(g[True]), average(g[True]), average(g[False]), auc(g[True], g[False]))
                   for stage, g in groups.items()}
    assert None in got and "no_event" in got


def test_no_replies(spark, replies):
    none = replies.limit(0)
    best = spark.createDataFrame([], "person_id long, job_id long, submission_type string")
    events = spark.createDataFrame([], "submission_id long, person_id long, job_id long, submission_type string, submitted_at timestamp")
    assert sc.compare_scorer_versions(none, best).count() == sc.later_hires_by_stage(none, events).count() == 0
