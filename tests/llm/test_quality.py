"""Counts against plain Python, the binomial tail against exact fractions, and the certified loss."""

import re
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F
from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def test_counts_equal_plain_python(spark):
    texts = made_up_texts(80) + ["a b c d e " * 40, "x y\nx y\n\nx y\n \n#*&<> 1", "a a a a a a", "p q r s t u p q r s t v"]
    rows = quality.measure(documents(spark, texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == dict(enumerate(map(plain_counts, texts)))


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 30, 400, 2000) for k in (0, 1, 5, 17) if k <= n]
    risk = Fraction(1, 20)
    got = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for row in got:
        want = 1 if row.k >= risk * row.n else sum(
            comb(row.n, i) * risk**i * (1 - risk)**(row.n - i) for i in range(row.k + 1))
        assert row.p == pytest.approx(float(want), rel=1e-7)


def test_bad_documents_go_and_good_ones_stay(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda my"
    good = [(i, f"{words} {i} {i + 1}", "en") for i in range(3000)]
    bad = [(i, " ".join(w + "###" for w in words.split()), "en") for i in range(3000, 3300)]
    few = [(4000, " ".join(w + "###" for w in words.split()), None), (4001, "", "en"), (4002, None, None)]
    docs = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 3200").select("doc_id", F.when(F.col("doc_id") < 3000, 1).otherwise(0).alias("quality"))
    kept = {r.doc_id for r in quality.judge(docs, labels.union(labels.limit(5))).where("kept").collect()}
    # The stratum without labels has no certified cutoff, so only base rules hold there.
    assert kept == {*range(3000), 4000}


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(no_documents(spark), labels).count() == 0
    rows = quality.judge(documents(spark, made_up_texts(5)), labels).collect()
    assert all(r.kept != r.base_failed for r in rows)
