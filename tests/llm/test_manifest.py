"""Manifests against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def plain_digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return plain_digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The root of a list of digests, and each one's siblings on the way up as (left, right)."""
    nodes, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 16
            ways[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
        nodes = [plain_digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], ways


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted(((row[0] is not None, row[0] or 0, plain_leaf(row)) for row in rows if row[1] == source))
        trees.append((mine, *plain_tree([leaf for *_, leaf in mine])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    return [(doc_id if known else None, leaf, subroot, root, way + top)
            for (mine, subroot, ways), top in zip(trees, tops) for (known, doc_id, leaf), way in zip(mine, ways)]


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_manifest_equals_a_plain_tree(spark, sources):
    texts = made_up_texts(330)
    rows = [(i if i % 50 else None, None if i % 9 == 1 else ["", "é", "b"][i % 3] + str(i % sources), "en", i, text)
            for i, text in enumerate(texts)] + [(5, "alone", None, None, None), (7, "", "x", 1, "t"), (7, "", "x", 1, "t")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, digest string")
    made = manifest.build_manifest(docs).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in made]
    assert in_order(got) == in_order(plain_manifest(rows))


@pytest.mark.parametrize("count", [1, 16, 17, 300])
def test_only_changed_copies_fail(spark, count):
    docs = documents(spark, made_up_texts(count)[:count])
    changed = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    rows = manifest.verify_copies(docs.withColumn("received", changed), "received").collect()
    texts = dict(docs.select("doc_id", "text").collect())
    assert len(rows) == count
    assert all(r.verified == (r.doc_id % 4 > 0 or texts[r.doc_id] is None) for r in rows)
    assert {r.root for r in rows} == {r.folded_root for r in rows if r.verified} or count == 1


def test_a_single_document_is_its_own_root(spark):
    row = manifest.verify_copies(documents(spark, ["only"]), "text").first()
    assert row.leaf == row.subroot == row.root == row.folded_root
    assert row.proof_sha256 == plain_digest("")


def test_empty_table(spark):
    assert manifest.build_manifest(no_documents(spark)).count() == 0
