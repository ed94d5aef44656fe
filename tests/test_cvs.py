"""Download-log reports against their SQL, and duplicate texts against a brute force."""

import datetime

from duckdb_rows import assert_same
from hirelens.operators import cvs
from hirelens.plans import reports

CASES = [
    ("latest_cv_per_url", cvs.LATEST_CV_PER_URL_SQL, ["url", "failed", "n_attempts", "last_fetched_at"]),
    ("cv_fetch_health_by_host", cvs.CV_FETCH_HEALTH_BY_HOST_SQL, None),
    ("shared_cv_urls", cvs.SHARED_CV_URLS_SQL, None),
]


def test_against_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        for name, sql, columns in CASES:
            assert_same(getattr(reports, name)(spark, d), sql, d, columns)


def test_duplicate_texts_brute_force(spark):
    t = datetime.datetime(2025, 1, 1)
    rows = [  # made-up latest-text rows: shared texts, a failure, an empty text
        ("u1", "same text", False), ("u2", "same text", False), ("u3", "same text", False),
        ("u4", "other", False), ("u5", "other", True), ("u6", "", False), ("u7", "", False),
        ("U1", "Same text", False), ("u8", "twice", False), ("u9", "twice", False),
    ]
    latest = spark.createDataFrame([(u, x, f, 1, t) for u, x, f in rows],
                                   "url string, text string, failed boolean, n_attempts long, "
                                   "last_fetched_at timestamp")
    got = {tuple(r.urls): (r.text_length, r.n_urls) for r in cvs.duplicate_cv_texts(latest).collect()}
    groups = {}
    for u, x, f in rows:
        if not f and x != "":
            groups.setdefault(x, []).append(u)
    want = {tuple(sorted(us)): (len(x), len(us)) for x, us in groups.items() if len(us) >= 2}
    assert got == want


def test_later_failure_is_not_rescued(spark):
    t = datetime.datetime(2025, 1, 1)
    rows = [  # made-up download log
        (1, "a", t, 200, b"old text", None), (2, "a", t + datetime.timedelta(1), 500, None, "HTTP 500"),
        (3, "b", t, 200, b"x", None), (4, "b", t, 200, b"\xff", None),
    ]
    log = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, "
                                      "http_status int, body binary, error string")
    got = {r.url: (r.text, r.failed, r.n_attempts) for r in cvs.latest_cv_per_url(cvs.extract_attempts(log)).collect()}
    assert got == {"a": (None, True, 2), "b": (None, True, 2)}
