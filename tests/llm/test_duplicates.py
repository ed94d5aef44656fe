"""Near and passage duplicates against brute force over all pairs and windows."""

import re

import numpy as np
import pytest
import xxhash
from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    labels = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= distance and labels[i] != labels[j]:
                    labels[i] = labels[j] = min(labels[i], labels[j])
                    changed = True
    return labels


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts(120)
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == components(prints)


@pytest.mark.parametrize("largest", [16384, 40])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, largest):
    """Also when shards outgrow a task and middle points take over."""
    monkeypatch.setattr(simhash, "LARGEST_SHARD", largest)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    values = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (12, 2))}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    place = {v: i for i, v in enumerate(values)}
    labels = list(range(len(values)))
    links = [(place[r.a], place[r.b]) for r in simhash.near_links(distinct).collect()]
    for _ in values:
        for a, b in links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert labels == components([v % 2**64 for v in values])


def plain_cut(texts, width):
    """Words left of each text, looking at every window of all earlier texts."""
    seen, result = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + width)}
        result.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
        seen.update(windows)
    return result


@pytest.mark.parametrize("width", [50, 13])
def test_cut_passages_equal_all_windows(spark, width):
    texts = made_up_texts(160) + ["same " * 300, "same " * 120, "same " * width]
    cut = substrings.remove_duplicate_substrings(documents(spark, texts), width)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut.collect()}
    assert [rows[i] for i in range(len(texts))] == plain_cut(texts, width)


def test_passages_go_from_every_repeat_within_a_text(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    earlier = f"{run('a', 70)} {run('p', 75)} {run('b', 70)}"
    once = f"{run('x', 90)} {run('p', 75)} {run('y', 90)}"
    texts = [earlier, f"{once} {once} {once}"]
    rows = substrings.remove_duplicate_substrings(documents(spark, texts)).collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in sorted(rows, key=lambda r: r.doc_id)] == plain_cut(texts, 50)
    docs = spark.createDataFrame([(0, earlier), (1, once), (1, once + " end")], "doc_id long, text string")
    rows = substrings.remove_duplicate_substrings(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 0), (1, 75), (1, 75)]


def test_repeated_and_missing_ids(spark):
    """Texts that share an id never cut each other; a text without an id is left alone."""
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "short"), (2, passage + " end"),
                                  (None, passage)], "doc_id long, text string")
    rows = substrings.remove_duplicate_substrings(docs, 50).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [
        (0, 60, 0), (1, 1, 0), (1, 60, 0), (1, 60, 0), (2, 61, 60)]
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == 5


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0
    assert substrings.remove_duplicate_substrings(no_documents(spark)).count() == 0
