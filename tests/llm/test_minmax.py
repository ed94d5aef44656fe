"""Near copies by min-max hashing against comparing all pairs of sets."""

import random
import re

import numpy as np
from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import minmax

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {*zip(words, words[1:])} if len(words) > 1 else {*words}


def plain_groups(sets):
    """For each set the first one that it is linked with, by comparing all pairs until nothing changes."""
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    labels = list(range(len(sets)))
    while any(labels[i] != labels[j] for i, j in links):
        for i, j in links:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def check(spark, texts):
    rows = {r.doc_id: r for r in minmax.near_duplicate_groups(documents(spark, texts)).collect()}
    sets = [*map(plain_set, texts)]
    assert [rows[i].n_shingles for i in range(len(texts))] == [*map(len, sets)]
    groups = plain_groups(sets)
    assert [rows[i].component_id for i in range(len(texts))] == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    return groups


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts(150)
    check(spark, texts + [texts[2].upper(), "One"])


def test_large_group_whose_copies_are_not_all_alike(spark):
    """Made-up copies with 0 to 9 changed words of 90: many pairs fall short of 80 %, some copies of all others."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(240):
        copy = list(words)
        for place in rng.sample(range(90), rng.randint(0, 9)):
            copy[place] = f"c{i}x{place}"
        texts.append(" ".join(copy))
    groups = check(spark, texts)
    assert len(set(groups)) > 5 and max(map(groups.count, groups)) > 100


def test_signature_values_agree_as_often_as_sets_overlap():
    random_numbers = np.random.default_rng(2).integers(0, 2**63, 1500, dtype=np.uint64)
    a, b = minmax.signatures([random_numbers[:1000], random_numbers[500:]])
    assert abs((a == b).mean() - 1 / 3) < 0.12


def test_missing_and_repeated_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    # Made-up documents: copies without ids, two texts under one id, a repeated row, empty texts.
    rows = [(None, text("a")), (None, text("a")), (None, text("b")), (4, text("b")), (5, text("c")), (5, text("d")),
            (6, text("d")), (7, text("e")), (7, text("e")), (8, None), (9, " "), (None, "")]
    got = minmax.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, None, True), (None, None, True), (None, 4, False), (4, 4, True), (5, 5, True), (5, 5, True),
            (6, 5, False), (7, 7, True), (7, 7, True), (8, 8, True), (9, 9, True), (None, None, True)]
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert minmax.near_duplicate_groups(no_documents(spark)).count() == 0
