"""Submission audits and funnel jobs against their reference SQL, on sf0.01 and odd rows."""

import pytest

from duckdb_rows import assert_same
from hirelens.operators import funnel, submissions as sb
from hirelens.plans import reports

CASES = [
    ("status_value_audit", sb.STATUS_VALUE_AUDIT_SQL),
    ("late_arriving_submissions", sb.LATE_ARRIVING_SUBMISSIONS_SQL),
    ("replayed_submissions", sb.REPLAYED_SUBMISSIONS_SQL),
    ("orphan_submissions", sb.ORPHAN_SUBMISSIONS_SQL),
    ("monthly_status_counts", sb.MONTHLY_STATUS_COUNTS_SQL),
    ("pair_status_history", sb.PAIR_STATUS_HISTORY_SQL),
    ("hiring_funnel_by_job", funnel.HIRING_FUNNEL_BY_JOB_SQL),
    ("stage_reach_counts", funnel.STAGE_REACH_COUNTS_SQL),
    ("time_to_hire", funnel.TIME_TO_HIRE_SQL),
    ("source_effectiveness", funnel.SOURCE_EFFECTIVENESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, odd_dir, name, sql):
    for d in (sf001, odd_dir):
        assert_same(getattr(reports, name)(spark, d), sql, d)


def test_distinct_candidates_within_tolerance(spark, sf001):
    from duckdb_rows import duck
    got = {r.job_id: (r.n_candidates, r.n_rows)
           for r in reports.distinct_candidates_per_job_approx(spark, sf001).collect()}
    exact = dict(((j, (n, rows)) for j, n, rows in duck(sf001).execute(
        "SELECT job_id, count(DISTINCT person_id), count(*) FROM submissions "
        "WHERE job_id IS NOT NULL AND person_id IS NOT NULL GROUP BY job_id").fetchall()))
    assert got.keys() == exact.keys()
    for j, (est, rows) in got.items():
        assert rows == exact[j][1]
        assert abs(est - exact[j][0]) <= 0.1 * exact[j][0]


def test_ingest_is_idempotent(spark, sf001, tmp_path):
    from hirelens.operators.submissions import split_ingest
    from hirelens.plans.pipeline import ingest_submissions
    clean = ingest_submissions(spark, sf001, str(tmp_path / "run"))
    again, quarantine = split_ingest(clean)
    assert quarantine.count() == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    from duckdb_rows import duck
    n = duck(sf001).execute("SELECT count(DISTINCT submission_id) FROM submissions "
                            "WHERE person_id IS NOT NULL AND job_id IS NOT NULL").fetchone()[0]
    assert clean.count() == n
    assert spark.read.parquet(str(tmp_path / "run" / "quarantine")).count() > 0
