"""Status transitions against their SQL, and the retry backlog against a brute force."""

import datetime
import json

from duckdb_rows import assert_same
from hirelens.operators import submissions as sb
from hirelens.operators.replies import classify_match_replies, reply_retry_backlog
from hirelens.plans import reports


def test_transitions_against_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(reports.status_transition_counts(spark, d), sb.STATUS_TRANSITION_COUNTS_SQL, d)


def test_transitions_on_made_up_events(spark):
    t = datetime.datetime(2025, 1, 1)
    h = datetime.timedelta(hours=1)
    rows = [  # made-up events: a replay, a repeated status, a null status and an untimed event
        (1, 1, 1, "lead", t, t), (2, 1, 1, "applicant", t + h, t), (2, 1, 1, "applicant", t + h, t),
        (3, 1, 1, "applicant", t + 2 * h, t), (4, 1, 1, None, t + 3 * h, t), (5, 1, 1, "reject", t + 4 * h, t),
        (6, 1, 1, "hired", None, t),
        (7, 2, 1, "lead", t, t), (8, 2, 1, "applicant", t, t),
    ]
    subs = spark.createDataFrame(rows, "submission_id long, person_id long, job_id long, "
                                       "submission_type string, submitted_at timestamp, loaded_at timestamp")
    got = {(r.from_status, r.to_status): (r.n_transitions, r.n_pairs)
           for r in sb.status_transition_counts(subs).collect()}
    assert got == {("lead", "applicant"): (2, 2), ("applicant", None): (1, 1), (None, "reject"): (1, 1)}


def _reply(rid, person, job, minute, status, body):
    return (rid, person, job, datetime.datetime(2025, 1, 1, 0, minute), status, body, 10)


OK = json.dumps({"results": [{"id": "a", "score": 1}]})


def test_backlog_matches_brute_force(spark):
    rows = [  # made-up reply log
        _reply(1, 1, 1, 0, 500, "oops"), _reply(2, 1, 1, 5, 200, OK),            # later ok: not in backlog
        _reply(3, 2, 1, 0, 200, OK), _reply(4, 2, 1, 9, 502, "bad gateway"),     # once ok: not in backlog
        _reply(5, 3, 1, 0, 200, "{}"), _reply(6, 3, 1, 1, 503, "down"),          # never ok
        _reply(7, 4, 1, 3, 200, "[1]"), _reply(8, 4, 1, 3, 404, "gone"),         # tie on time: larger id wins
    ]
    log = spark.createDataFrame(rows, "reply_id long, person_id long, job_id long, requested_at timestamp, "
                                      "http_status int, body string, latency_ms int")
    outcome = {r.reply_id: r.outcome for r in classify_match_replies(log).collect()}
    want = {}
    for rid, p, j, at, status, _, _ in rows:
        want.setdefault((p, j), []).append((at, rid, status, outcome[rid]))
    expected = {}
    for pair, calls in want.items():
        if all(c[3] != "ok" for c in calls):
            at, rid, status, out = max(calls)
            expected[pair] = (len(calls), status, out, at)
    got = {(r.person_id, r.job_id): (r.n_calls, r.last_http_status, r.last_outcome, r.last_requested_at)
           for r in reply_retry_backlog(log).collect()}
    assert got == expected
    assert set(got) == {(3, 1), (4, 1)} and got[(4, 1)][1] == 404


def test_backlog_over_tables(spark, sf001):
    backlog = reports.reply_retry_backlog(spark, sf001)
    latest = reports.latest_reply_per_pair(spark, sf001)
    never_ok = latest.where("n_ok = 0").count()
    assert backlog.count() == never_ok
