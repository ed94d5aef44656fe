"""The filter audit against applying the filters one after the other to every document."""

import re
from itertools import permutations

import numpy as np
import pytest
from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_failures(rows):
    """The names of the filters that each (doc_id, text) fails."""
    result = []
    for doc_id, text in rows:
        text, words = text or "", WORD.findall(text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(
                     other is not None and other < doc_id and (t or "") == text for other, t in rows)}
        result.append({name for name, fails in tests.items() if fails})
    return result


def plain_audit(rows):
    """The audit of (part, failures, good, toxic) rows, document by document."""
    result = {}
    for part in {row[0] for row in rows}:
        mine, totals = [row for row in rows if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                totals[name] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), sum(name in row[1] for row in mine) - len(gone),
                    sum(row[1] == {name} for row in mine), sum(row[2] for row in gone), sum(row[3] for row in gone)]
        for (of, order, step), row in result.items():
            if of == part:
                row.append(totals[order[step - 1]])
    return {key: tuple(row) for key, row in result.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = np.random.default_rng(5)
    texts = [None if t is None else t if i % 3 else t + rng.choice([" #", " ABCDEFGHIJ" * 30, " x" * 400])
             for i, t in enumerate(made_up_texts(90))]
    docs = documents(spark, texts)
    # Made-up labels: one repeats an id, one lacks it, one is null.
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 3)] + [(3, 0, 1), (None, 1, 1), (7, None, None)]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    audit = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in audit.collect()}
    ids = list(enumerate(texts))
    want = plain_audit([("" if i % 7 == 0 else "en", fails, i in good, i in toxic)
                        for (i, _), fails in zip(ids, plain_failures(ids))])
    assert rows == want
    assert len(rows) == 2 * 600


def test_missing_and_repeated_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "a"), (2, "b"), (None, "b"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string")
    judged = filter_audit.judge_texts(docs).collect()
    want = sorted("E" in fails for fails in plain_failures(rows))
    assert sorted(bool(r.failed & filter_audit.COPY) for r in judged) == want


def test_a_text_that_most_documents_hold(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', string(id)) as text", "'en' as lang")
    judged = filter_audit.judge_texts(docs)
    assert judged.count() == 5000
    assert judged.where(judged.failed.bitwiseAND(filter_audit.COPY) > 0).count() == 1666


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000, 4097])
def test_bits_are_counted_as_one_by_one(size):
    words = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(no_documents(spark), labels).count() == 0
