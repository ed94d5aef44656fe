"""Near-duplicate postings against a brute-force pairwise Jaccard over made-up postings."""

import itertools
import random

from hirelens.operators.similarity import near_duplicate_job_postings


def _postings(seed=3):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(120)) for _ in range(12)]
    rows, pid = [], 1
    for text in base:
        words = text.split(" ")
        rows.append((pid, text)); pid += 1
        rows.append((pid, text)); pid += 1                       # exact copy
        for edits in (2, 6, 15):                                  # near copies
            w = list(words)
            for _ in range(edits):
                w[rng.randrange(len(w))] = rng.choice(vocab)
            rows.append((pid, "<p>" + " ".join(w) + "</p>")); pid += 1
    rows += [(pid, "too short text"), (pid + 1, None), (pid + 2, "")]
    return rows


def _clean_words(text):
    import html
    import re
    t = re.sub(r"<[^>]+>", " ", text)
    t = html.unescape(t).replace("\\/", "/").replace("\\\\", "\\")
    return re.sub(r"\s+", " ", t).strip().lower().split(" ")


def _brute(rows, threshold):
    sets = {}
    for pid, text in rows:
        if text is None:
            continue
        w = _clean_words(text)
        if len(w) < 5:
            continue
        sets[pid] = {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    rows = _postings()
    jobs = spark.createDataFrame(rows, "id long, description string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_job_postings(jobs).collect()}
    want_07 = _brute(rows, 0.7)
    want_08 = _brute(rows, 0.8)
    assert want_08, "the made-up postings must hold near copies"
    for pair, sim in got.items():
        assert pair in want_07 and abs(sim - want_07[pair]) < 1e-12
    found = sum(1 for p in want_08 if p in got)
    assert found >= 0.95 * len(want_08)


def test_no_word_runs_pass_through_the_driver(spark, tmp_path):
    spark.createDataFrame(_postings(), "id long, description string").write.parquet(f"{tmp_path}/jobs")
    pairs = near_duplicate_job_postings(spark.read.parquet(f"{tmp_path}/jobs"))
    assert pairs.count() > 0
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
