"""The continuous top K equals the one over all events, whatever the order of arrival."""

import random

from hirelens.functions.status import STATUS_RANKS
from hirelens.operators.cohort import top_k_cohort
from hirelens.schemas import JOBS, PEOPLE, SUBMISSIONS
from hirelens.streaming import jobs as st


def test_any_order_of_arrival(spark, tmp_path):
    rng = random.Random(9)
    statuses = [*STATUS_RANKS, "Hired", "", None]
    events = [(i, rng.choice([*range(8), None]), rng.choice([*range(5), None]), rng.choice(statuses), None, None, None) for i in range(90)]
    jobs = spark.createDataFrame([(i, name) + (None,) * 12 for i, name in enumerate(["java", "Web", "cook", "qa", "java"])], JOBS)
    people = spark.createDataFrame([(i, "u" if i else "", None, None) for i in range(8)], PEOPLE)
    for k in (4, 5):
        rng.shuffle(events)
        run = f"{tmp_path}/{k}"
        for i in range(0, len(events), 30):
            # Ten rows of the batch before come again.
            arrived = events[max(i - 10, 0):i + 30]
            spark.createDataFrame(arrived, SUBMISSIONS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
            st.run_top_k_cohort(st.submission_stream(spark, f"{run}/landing"), jobs, people, f"{run}/table",
                                f"{run}/checkpoint", k).awaitTermination()
            seen = spark.createDataFrame(events[:i + 30], SUBMISSIONS)
            got = [tuple(r) for r in st.read_top_k_cohort(spark, f"{run}/table").orderBy("seq").collect()]
            assert got == [tuple(r) for r in top_k_cohort(seen, jobs, people, k).orderBy("seq").collect()]
            assert len(got) == k
