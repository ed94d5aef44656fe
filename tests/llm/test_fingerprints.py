"""Order MinHash on edited texts, and the editing against plain Python."""

import hashlib
import random

from small_tables import documents, made_up_texts, no_documents

from hirelens.llm.order_minhash import compare_with_edits, with_fingerprint, likeness


def test_edited_texts_and_their_likeness(spark):
    texts = made_up_texts(60)
    rows = {r.doc_id: r for r in compare_with_edits(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    by_text, nearer, long = {}, 0, 0
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i - 1) % len(texts)] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(" ".join(text.split(" ")), rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_next <= 1
        if len(text) > 100 and text != following and " " in text:
            long += 1
            nearer += rows[i].near_edited > rows[i].near_next
    assert nearer > 0.9 * long


def test_likeness_follows_edits_and_order(spark):
    words = [f"word{i}" for i in range(400)]
    changed = lambda n: " ".join("new" if n and i % (400 // n) == 3 else w for i, w in enumerate(words))
    texts = [" ".join(words), changed(0), changed(10), changed(80), " ".join(words[200:] + words[:200]),
             " ".join(reversed(words)), "same " * 400, "same " * 300]
    rows = with_fingerprint(documents(spark, texts), "text", "mark").select("doc_id", "mark").collect()
    pairs = spark.createDataFrame([(r.doc_id, rows[0].mark, r.mark) for r in rows], "i long, a string, b string")
    near = {r[0]: r[1] for r in pairs.select("i", likeness("a", "b")).collect()}
    assert near[0] == near[1] == 1
    assert near[1] > near[2] > near[3] > near[5]
    assert near[4] < 1
    assert rows[6].mark != rows[7].mark


def test_an_insertion_hardly_changes_a_text_without_spaces(spark):
    rng = random.Random(2)
    # Made-up text: random Chinese characters.
    write = lambda: "".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(800))
    text = write()
    rows = with_fingerprint(documents(spark, [text, text[:3] + "x" + text[3:], write()]), "text", "mark")
    marks = {r.doc_id: r.mark for r in rows.select("doc_id", "mark").collect()}
    pairs = spark.createDataFrame([(i, marks[0], marks[i]) for i in marks], "i long, a string, b string")
    near = {r[0]: r[1] for r in pairs.select("i", likeness("a", "b")).collect()}
    assert near[0] == 1 and near[1] > 0.8 and near[2] < 0.1


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "x y z"), (1, "x y z")], "doc_id long, text string")
    assert compare_with_edits(docs).count() == 3
    assert compare_with_edits(no_documents(spark)).count() == 0
