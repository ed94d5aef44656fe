"""The cohort queries against their reference SQL and their laws."""

from pyspark.sql import functions as F

from duckdb_rows import assert_same
from hirelens.functions.status import REJECT_FIRST_RANKS
from hirelens.operators import cohort
from hirelens.sources import tables as tb


def _tables(spark, d):
    return tb.submissions(spark, d), tb.jobs(spark, d), tb.people(spark, d)


def test_status_rank(spark, sf001):
    from hirelens.operators.submissions import status_ranks
    s, _, _ = _tables(spark, sf001)
    assert_same(status_ranks(s), cohort.STATUS_RANK_SQL, sf001)


def test_best_status_per_pair(spark, sf001):
    s, _, _ = _tables(spark, sf001)
    assert_same(cohort.best_status_per_pair(s), cohort.BEST_STATUS_PER_PAIR_SQL, sf001)


def test_technical_jobs_and_people(spark, sf001):
    from hirelens.operators.jobs import technical_jobs
    s, j, p = _tables(spark, sf001)
    assert_same(technical_jobs(j), cohort.TECHNICAL_JOBS_SQL, sf001)
    assert_same(cohort.people_with_cv(p), cohort.PEOPLE_WITH_CV_SQL, sf001)


def test_cohort_keys(spark, sf001):
    s, j, p = _tables(spark, sf001)
    assert_same(cohort.cohort_keys(s, j, p), cohort.COHORT_KEYS_SQL, sf001)


def test_cohort_keys_odd(spark, odd_dir):
    s, j, p = _tables(spark, odd_dir)
    assert_same(cohort.cohort_keys(s, j, p), cohort.COHORT_KEYS_SQL, odd_dir)


def test_top_k_is_prefix(spark, sf001):
    s, j, p = _tables(spark, sf001)
    assert_same(cohort.top_k_cohort(s, j, p, 100), cohort.TOP_K_COHORT_SQL, sf001)
    a = [tuple(r) for r in cohort.top_k_cohort(s, j, p, 7).orderBy("seq").collect()]
    b = [tuple(r) for r in cohort.top_k_cohort(s, j, p, 8).orderBy("seq").collect()]
    assert a == b[:7]


def test_reprioritized(spark, sf001):
    s, j, p = _tables(spark, sf001)
    got = cohort.cohort_keys(s, j, p, ranks=REJECT_FIRST_RANKS)
    assert_same(got, cohort.REPRIORITIZED_COHORT_SQL, sf001)


def test_seq_independent_of_partitioning(spark, sf001):
    s, j, p = _tables(spark, sf001)
    a = cohort.cohort_keys(s.repartition(3), j, p).orderBy("seq").collect()
    b = cohort.cohort_keys(s.repartition(17), j, p).orderBy("seq").collect()
    assert a == b
    assert [r.seq for r in a] == list(range(1, len(a) + 1))


def test_best_status_cases(spark):
    rows = [(1, 1, 1, "lead"), (2, 1, 1, "offer"), (3, 1, 1, "hired"),
            (4, 2, 1, "applicant"), (5, 2, 1, "reject"),
            (6, 3, 1, "reject"), (7, 3, 1, "reject"),
            (8, 4, 1, "withdrawn"), (9, 4, 1, None), (10, 5, None, "hired")]
    df = spark.createDataFrame(rows, "submission_id long, person_id long, job_id long, submission_type string")
    got = {(r.person_id, r.job_id): (r.submission_type, r.status_rank, r.n_rows)
           for r in cohort.best_status_per_pair(df).collect()}
    assert got == {(1, 1): ("hired", 1, 3), (2, 1): ("applicant", 6, 2),
                   (3, 1): ("reject", 10, 2), (4, 1): ("withdrawn", 11, 2)}
