"""All stages over small made-up documents: what goes, what stays, and that nothing is lost on the way."""

import numpy as np
from small_tables import made_up_texts

import corpus_pipeline
from hirelens.llm.bpe import encoder
from hirelens.llm.queries import vocabulary_path


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    clean = [f"t{i}a t{i}b " + " ".join(f"w{i}x{k}" for k in range(70)) for i in range(30)]
    secret = "password=abcdefghijklmnop "
    texts = clean + [clean[3], "short", secret + clean[4][:200] + " own end of this text here"] + made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in seen.collect()}
    assert all(rows[i].text == clean[i] and rows[i].n_chars == len(clean[i]) for i in range(30))
    assert 30 not in rows and 31 not in rows
    assert rows[32].text.startswith("[secret] ")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    for i in range(30):
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert ids == encoder(vocabulary_path()).encode_bytes(clean[i]) + np.uint32(1).tobytes()


def test_one_of_each_group_stays_whatever_its_id(spark):
    # Made-up documents: a copy without an id, two texts without ids, two texts under one id, a repeated row.
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (None, text("a")), (None, text("b")), (None, text("c")),
            (2, text("d")), (2, text("e")), (3, text("f")), (3, text("f")), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    want = [(1, text("a")), (None, text("b")), (None, text("c")), (2, text("d")), (2, text("e")), (3, text("f")), (4, None)]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)
