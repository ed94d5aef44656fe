"""Hand-derived cases for status ranks, title keywords, text cleaning, CV text, locations and replies."""

import json

import pytest
from pyspark.sql import functions as F

from hirelens.functions.status import is_technical, status_rank
from hirelens.functions.text import clean_text, merge_locations, normalize_cv_text
from hirelens.operators.replies import classify_match_replies, explode_match_scores

STATUS_CASES = [("hired", 1), ("applicant", 6), ("reject", 10), ("rejected", 11), ("Hired", 11), (None, 11)]

TITLE_CASES = [("BACKEND Engineer", True), ("Retail Manager", True), ("HTML Editor", True),
               ("Qatar Sales", True), ("Front-End Engineer", False), ("Fullstack Engineer", False),
               ("Data Scientist", False), (None, None)]

CLEAN_CASES = [
    (None, None), ("", ""), ("<br>", ""), ("<p>a</p><p>b</p>", "a b"), ("x<a\nhref=y>z", "x z"),
    ("a <> b", "a <> b"), ("a < b and c > d", "a d"), ("<style>p{margin:0}</style>x", "p{margin:0} x"),
    ("&lt;b&gt;x", "<b>x"), ("&amp;lt;", "&lt;"), ("a&nbsp;&nbsp;b", "a b"), ("it&apos;s", "it's"),
    ("R&amp D", "R& D"), ("&#150;", "–"), ("&bogus;", "&bogus;"),
    ("?a=1&region=eu", "?a=1®ion=eu"),
    ("CI\\/CD", "CI/CD"), ("a\\\\b", "a\\b"), ("a\\\\/b", "a\\/b"), ("a&#92;/b", "a/b"), ("a\\nb", "a\\nb"),
    (" a\r\n\tb c\u001f", "a b c"),
    ("　wide spaces ", "wide spaces"),
]

NORMALIZE_CASES = [(None, ""), ("", ""), ("\f", ""), ("Py\u0000thon", "Python"),
                   ("• full-stack\n• SQL", "full stack SQL"), ("2019-2021", "2019 2021"),
                   ("2019–2021", "2019–2021"), ("engi-\nneer", "engi neer"),
                   ("<b>a</b> &amp;", "<b>a</b> &amp;")]

LOCATION_CASES = [((None, None), ""), ((" ", ", ,"), ""), ((None, "B, A, B"), "B, A"),
                  (("Austin, TX", "Dallas, TX"), "Austin, TX, Dallas"),
                  (("remote", " Remote ,,Austin"), "remote, Remote, Austin"), (("\tA ", "A"), "A")]


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}")


def test_status_rank(spark):
    df = _one_column(spark, [s for s, _ in STATUS_CASES])
    got = [r.r for r in df.orderBy("i").select(status_rank(F.col("v")).alias("r")).collect()]
    assert got == [r for _, r in STATUS_CASES]


def test_title_keywords(spark):
    df = _one_column(spark, [s for s, _ in TITLE_CASES])
    got = [r.t for r in df.orderBy("i").select(is_technical(F.col("v")).alias("t")).collect()]
    assert got == [t for _, t in TITLE_CASES]


def test_clean_text(spark):
    df = _one_column(spark, [s for s, _ in CLEAN_CASES])
    got = [r.c for r in df.orderBy("i").select(clean_text(F.col("v")).alias("c")).collect()]
    for (raw, want), g in zip(CLEAN_CASES, got):
        assert g == want, (raw, g, want)


def test_normalize_cv_text(spark):
    df = _one_column(spark, [s for s, _ in NORMALIZE_CASES])
    got = [r.c for r in df.orderBy("i").select(normalize_cv_text(F.col("v")).alias("c")).collect()]
    for (raw, want), g in zip(NORMALIZE_CASES, got):
        assert g == want, (raw, g, want)


def test_merge_locations(spark):
    df = spark.createDataFrame([(i, p, loc) for i, ((p, loc), _) in enumerate(LOCATION_CASES)],
                               "i int, p string, l string")
    got = [r.m for r in df.orderBy("i").select(merge_locations(F.col("p"), F.col("l")).alias("m")).collect()]
    assert got == [m for _, m in LOCATION_CASES]


OBJ = {"id": "r1", "score": 0.8, "confidence": 0.5, "consistency": 1, "detailed_scoring": {"b": 1, "a": 2}}

# Made-up scorer replies covering every reply shape the classifier distinguishes.
REPLY_CASES = [
    (json.dumps({"results": [OBJ, OBJ]}), "ok", 2),
    (json.dumps({"other": 1}), "empty", 0),
    (json.dumps({"results": []}), "empty", 0),
    (json.dumps({"results": {}}), "empty", 0),
    (json.dumps({"results": ""}), "empty", 0),
    ("not json", "malformed", 0),
    ("", "malformed", 0),
    ("[1, 2]", "malformed", 0),
    (json.dumps({"results": None}), "malformed", 0),
    (json.dumps({"results": 3}), "malformed", 0),
    (json.dumps({"results": True}), "malformed", 0),
    (json.dumps({"results": "x"}), "malformed", 0),
    (json.dumps({"results": {"a": 1}}), "malformed", 0),
    (json.dumps({"results": [OBJ, 7, OBJ]}), "malformed", 1),
    (json.dumps({"results": ["s"]}), "malformed", 0),
    ('{"results": [{"score": NaN}]}', "ok", 1),
    ('{"results": [7], "results": [{"id": 1}]}', "ok", 1),
    ('{"results": [{"id": 1}], "results": []}', "empty", 0),
]


@pytest.fixture(scope="module")
def reply_log(spark):
    rows = [(i + 1, 10, 20 + i, 200, body) for i, (body, _, _) in enumerate(REPLY_CASES)]
    return spark.createDataFrame(rows, "reply_id long, person_id long, job_id long, "
                                       "http_status int, body string")


def test_classify_replies(reply_log):
    got = {r.reply_id: (r.outcome, r.n_results, r.has_raw)
           for r in classify_match_replies(reply_log).collect()}
    for i, (body, outcome, n) in enumerate(REPLY_CASES):
        assert got[i + 1] == (outcome, n, outcome == "malformed"), body


def test_score_rows_stop_at_first_non_object(reply_log):
    rows = explode_match_scores(reply_log).collect()
    per_reply = {}
    for r in rows:
        per_reply.setdefault(r.reply_id, []).append(r.pos)
    want = {i + 1: list(range(n)) for i, (_, _, n) in enumerate(REPLY_CASES) if n}
    assert {k: sorted(v) for k, v in per_reply.items()} == want
    first = [r for r in rows if r.reply_id == 1 and r.pos == 0][0]
    assert first.id == "r1" and abs(first.score - 0.8) < 1e-12
    assert json.loads(first.detailed_scoring) == OBJ["detailed_scoring"]
    nan_row = [r for r in rows if r.reply_id == 16][0]
    assert nan_row.score != nan_row.score
