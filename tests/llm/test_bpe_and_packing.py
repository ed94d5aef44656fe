"""Encoding against the tokenizers library, and packing as an exact round trip."""

import os
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from small_tables import documents, made_up_texts, no_documents
from tokenizers import Tokenizer

from hirelens.llm import bpe, packing
from hirelens.llm.queries import vocabulary_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_decoded_text_equal_the_library(spark, library):
    texts = made_up_texts(60)
    rows = bpe.encode_documents(documents(spark, texts), vocabulary_path()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, texts[row.doc_id]
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_encoding_given_documents(spark, library):
    path = f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet"
    docs = spark.read.parquet(path)
    texts = [r.text or "" for r in docs.select("text").collect()]
    want = sorted(tuple(x.ids) for x in library.encode_batch(texts, add_special_tokens=False))
    assert sorted(tuple(r.ids) for r in bpe.encode_documents(docs, vocabulary_path()).collect()) == want


def test_merging_an_unbroken_word_takes_the_lowest_rank_first(library):
    coder = bpe.encoder(vocabulary_path())
    for word in ("abababababab", "hello" * 200, "zzzzzzzzz", "é" * 31):
        ids = np.frombuffer(coder.encode_bytes(word), "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids


def test_every_token_lies_in_exactly_one_piece(spark, library):
    texts = made_up_texts(150)
    pieces = packing.pack_documents(documents(spark, texts), vocabulary_path()).collect()
    whole, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        whole[p.doc_id][p.start] = bytes(p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part in sorted(whole[i].items())), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    tokens = sum(p.length for p in pieces)
    assert len(sequences) <= 1.05 * tokens / 2048 + 8


def test_patterns_reach_the_best_packing_of_a_small_histogram():
    # Six halves and six pairs of one third and two thirds fill nine sequences of twelve units.
    patterns = packing.solve_patterns({6: 6, 4: 6, 8: 6}, classes=12)
    assert sum(times for _, times in patterns) == pytest.approx(9, rel=1e-2)


def test_empty_table(spark):
    assert bpe.encode_documents(no_documents(spark), vocabulary_path()).count() == 0
    assert packing.pack_documents(no_documents(spark), vocabulary_path()).count() == 0


@pytest.mark.parametrize("module", [bpe, packing])
def test_encoders_work_where_the_package_is_missing(module, tmp_path):
    """A Python worker gets the code with its task and keeps the loaded vocabulary."""
    path = vocabulary_path()
    task = cloudpickle.dumps(lambda: module.encoder(path).encode_bytes("hello world") if module.encoder(path) is module.encoder(path) else b"")
    script = ("import importlib.util, pickle, sys; assert not importlib.util.find_spec('hirelens'); "
              "sys.stdout.write(pickle.load(sys.stdin.buffer)().hex())")
    run = subprocess.run([sys.executable, "-c", script], input=task, capture_output=True, cwd=tmp_path,
                         env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"})
    assert run.stdout.decode() == module.encoder(path).encode_bytes("hello world").hex(), run.stderr.decode()
