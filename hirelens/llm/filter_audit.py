"""What each of several filters removes, in every order in which they can be applied.

A document fails some of the filters.  From that follows which of the 32 subsets
of five filters it survives: those that hold none of the failed ones.  These
are the bits of its survival word.  Counting, bit by bit, how many words have
each bit set gives the survivors of every subset at once, and the outcome of any
order is a difference of two such counts.

The bits are counted with carry-save adders, which add three words to a sum and
a carry for all 32 positions in five operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import spread_join
from hirelens.llm.texts import map_values, or_empty, store

# The filters in the order of their bits; the last one looks at all texts, the others at one.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
SIGNS = re.compile(r"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# For each set of failed filters, the word of the subsets that a document survives.
SURVIVES = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                     for failed in range(SUBSETS)], np.uint32)

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """Bits of the filters that a text fails on its own.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    3 % of the characters are capitals A to Z.  D: holds one of ``#$%&*|``.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
             SIGNS.search(text) is not None)
    return sum(failed << i for i, failed in enumerate(fails))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, from the lowest bit on."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def judge_texts(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the bits of the filters that each text fails.

    The fifth filter fails a text that a document with a smaller id holds too.
    """
    def make():
        def work(texts: list[str]) -> list:
            return [[failed_filters(text) for text in texts],
                    [blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest() for text in texts]]
        return work

    texts = docs.select("doc_id", or_empty(part).alias("part"), or_empty("text").alias("text"))
    judged = store(map_values(texts, ["doc_id", "part"], "text", "failed int, digest binary", make), "failed-filters")
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = copied.where("first < last").select("digest", "first")
    copy = F.when(F.col("doc_id") > F.col("first"), COPY).otherwise(0)
    return spread_join(judged, firsts, "digest", "doc_id", "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def survivors(judged: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones that survive each subset of filters, per part.

    Takes ``part``, ``failed``, ``good`` and ``toxic``.  Every task adds up its
    own words first, so a part that holds most documents costs no more.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (part, good, toxic), rows in batch.groupby(["part", "good", "toxic"]):
                counts = bit_counts(SURVIVES[rows["failed"].to_numpy()])
                yield pd.DataFrame({"part": part, "subset": np.arange(SUBSETS, dtype=np.int32), "documents": counts,
                                    "good": counts * good, "toxic": counts * toxic})

    counted = judged.select("part", "failed", "good", "toxic").mapInPandas(
        count, "part string, subset int, documents long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def outcomes(documents: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """The audit's rows for one part, from the survivors of every subset."""
    rows, total, everything = [], dict.fromkeys(FILTERS, 0), SUBSETS - 1
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = documents[before] - documents[after]
            total[name] += removed
            rows.append(("".join(order), step, documents[after], removed, documents[0] - documents[bit] - removed,
                         documents[everything ^ bit] - documents[everything],
                         good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return [(*row, total[row[0][row[1] - 1]]) for row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each value of the column ``part``, order of the filters and step in it.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but were gone before; ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` count the removed
    ones that ``labels`` calls so.  ``shapley`` adds up what the filter removes
    in all orders.

    A null text or part counts as ''.  Rows that repeat an id are documents of
    their own, but no copies of each other; a document without an id is neither a
    copy nor labelled.  Where labels repeat an id, one that says so is enough.
    An empty table gives no rows.  Other columns are ignored.
    """
    says = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)))
    known = labels.groupBy("doc_id").agg(says("quality").alias("good"), says("toxic").alias("toxic"))
    sure = lambda column: F.coalesce(column, F.lit(False)).alias(column)
    judged = judge_texts(docs, part).join(known, "doc_id", "left").select("part", "failed", sure("good"), sure("toxic"))
    in_order = F.array_sort(F.collect_list(F.struct("subset", "documents", "good", "toxic")))
    per_part = survivors(judged).groupBy("part").agg(in_order.alias("counts"))

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in AUDIT.split(", ")]
        for batch in batches:
            for part, *counts in batch.itertuples(index=False):
                yield pd.DataFrame([(part, *row) for row in outcomes(*counts)], columns=names)

    columns = [F.col("counts")[c].alias(c) for c in ("documents", "good", "toxic")]
    return per_part.select("part", *columns).mapInPandas(spell_out, AUDIT)
