"""Duplicate passages by matching hashes of content-defined blocks and word windows.

Every text is compared with the texts that have smaller ids.  A repeated passage
has the same blocks (see ``windows``) wherever it stands, but for its two ends.
Those lie inside blocks that agree with an earlier one only in part; such blocks
are compared window by window, so that each passage is found to its exact end.
A window holds ``width`` words.

Only hashes are grouped, as smallest ids, so a passage that a third of all
texts share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import map_values, or_empty, store
from hirelens.llm.windows import blocks, hash_windows, hash_words, mix, split_words
from hirelens.operators.joins import spread_join

# Names a text: rows may share an id.
KEY = ["doc_id", "version"]


def index_blocks(docs: DataFrame, width: int) -> DataFrame:
    """One row per block of each text: its ``KEY``, ``start, windows, anchor, digest``."""
    def make():
        def work(texts: list[str]) -> list:
            rows = []
            for text in texts:
                words = split_words(text)
                if len(words) < width:
                    rows.append([np.zeros(0, np.int64)] * 4)
                    continue
                found = blocks(hash_words(words), width)
                rows.append([found["start"], found["windows"], found["anchor"].view(np.int64),
                             mix(found["head"], found["tail"]).view(np.int64)])
            ends = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
            kinds = np.int32, np.int32, np.int64, np.int64
            return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column).astype(kind)))
                    for column, kind in zip(zip(*rows), kinds)]
        return work

    lists = map_values(docs, KEY, "text", "start array<int>, windows array<int>, "
                       "anchor array<long>, digest array<long>", make)
    return lists.select(*KEY, F.inline(F.arrays_zip("start", "windows", "anchor", "digest")))


def boundary_windows(rows: DataFrame, parts: DataFrame, width: int) -> DataFrame:
    """Both hashes of every window in the listed blocks: ``KEY``, ``start, first, second``.

    The text is in ``_row``, which is taken whole, as in the last join of all,
    so that Spark shuffles the rows once for both.
    """
    listed = parts.groupBy(*KEY).agg(F.collect_set(F.struct("start", "windows")).alias("parts"))
    joined = rows.join(listed, KEY).select(*KEY, F.struct("_row", "parts").alias("value"))

    def make():
        def work(values: list[dict]) -> list:
            columns = [], [], []
            for value in values:
                hashes = hash_words(split_words(value["_row"]["text"] or ""))
                places = np.concatenate([np.arange(p["start"], p["start"] + p["windows"])
                                         for p in value["parts"]])
                columns[0].append(places.astype(np.int32))
                for family in (0, 1):
                    made = hash_windows(hashes, width, family)[places]
                    columns[1 + family].append(made.view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
            return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in columns]
        return work

    lists = map_values(joined, KEY, "value",
                       "start array<int>, first array<long>, second array<long>", make)
    return lists.select(*KEY, F.inline(F.arrays_zip("start", "first", "second")))


def duplicate_windows(docs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Runs of windows that also start in a text with a smaller id: ``KEY``, ``start, windows``.

    ``docs`` has ``KEY`` and ``text``, ``rows`` the same texts in ``_row``.
    """
    indexed = store(index_blocks(docs, width), "substring-blocks")
    common = (indexed.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("anchor"))
    # A common passage puts its anchor into a large part of all texts.
    shared = store(spread_join(indexed, common, "anchor", "doc_id").select(
        *KEY, "start", "windows", F.struct("anchor", "digest").alias("block")), "shared-blocks")
    first = store(shared.groupBy("block").agg(F.min("doc_id").alias("first")).select(
        "block", "first", F.col("block.anchor").alias("anchor")), "first-blocks")
    several = first.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("varies"))
    varying = spread_join(first, several, "anchor", "block", "left").select("block", "first", "varies")
    placed = spread_join(shared, varying, "block", "doc_id")
    whole = placed.where("first < doc_id").select(*KEY, "start", "windows")
    # A text may hold a block many times; each can contain part of an earlier passage.
    parts = placed.where("first = doc_id and varies").select(*KEY, "start", "windows")
    windows = boundary_windows(rows, parts, width)
    earliest = windows.groupBy("first", "second").agg(F.min("doc_id").alias("earliest"))
    partly = (windows.join(earliest, ["first", "second"]).where("earliest < doc_id")
              .select(*KEY, "start", F.lit(1).alias("windows")))
    return whole.unionByName(partly)


def remove_duplicate_substrings(docs: DataFrame, width: int = 50,
                                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every word that lies in ``width`` words which also start in a text with a smaller id.

    Words are runs of characters other than ASCII white space; texts are judged
    as given, not as cut.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space.  A null text has no words; a
    text of fewer than ``width`` words is kept whole.  Texts that share an id do
    not cut each other, a text without an id is kept whole and cuts no other.
    Returned too are the columns named in ``keep``; others are ignored.
    """
    keep = [c for c in keep if c not in ("n_words", "n_removed", "kept")]
    filled = or_empty("text")
    known = docs.where("doc_id is not null")
    texts = known.select("doc_id", filled.alias("text"), F.xxhash64(filled).alias("version"))
    row = F.struct(*dict.fromkeys([*keep, "text"])).alias("_row")
    rows = known.select("doc_id", F.xxhash64(filled).alias("version"), row)
    factors = duplicate_windows(texts, rows, width).groupBy(*KEY).agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))
    cut = rows.join(factors, KEY, "left").select("_row", "starts", "counts")
    uncut = docs.where("doc_id is null").select(row, *[F.lit(None).cast("array<int>").alias(c) for c in ("starts", "counts")])
    joined = cut.unionByName(uncut).select(
        *[F.col("_row")[c].alias(c) for c in keep],
        F.struct(or_empty("_row.text").alias("text"), "starts", "counts").alias("_words"))

    def make():
        def work(values: list[dict]) -> list:
            sizes, removed, kept = [], [], []
            for value in values:
                words = split_words(value["text"])
                size = len(words)
                if value["starts"]:
                    starts = np.array(value["starts"])
                    edges = np.bincount(starts, minlength=size + 1) - np.bincount(
                        starts + value["counts"] + width - 1, minlength=size + 1)
                    words = [words[i] for i in np.flatnonzero(edges.cumsum()[:size] == 0)]
                sizes.append(size)
                removed.append(size - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            return [sizes, removed, kept]
        return work

    return map_values(joined, keep, "_words", "n_words long, n_removed long, kept string", make)
