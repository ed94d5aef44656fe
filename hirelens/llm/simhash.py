"""SimHash fingerprints of word shingles, linked through vantage-point trees.

Fingerprints within ``max_distance`` bits agree on one of ``max_distance + 1``
parts, so each is sent to one shard per part, named by that part's first bits.
In its shard a vantage-point tree splits the fingerprints by their distance to
a chosen one, and a search skips every branch that the triangle inequality
rules out.  Equal fingerprints count once, and a shard passes on a spanning
forest of its links rather than all of them.

A shard that still outgrows one task, as a large group of near copies makes it,
is searched by middle points instead: two fingerprints differ in two bits or
fewer just if both lie within one bit of a common third.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelens.llm.components import connected_components
from hirelens.llm.texts import map_values, or_empty, store

BITS = 64
# Fingerprints that a shard should hold, and the most that one task searches.
SHARD_SIZE = 2048
LARGEST_SHARD = 16384
LEAF_SIZE = 64
LINKS_AT_A_TIME = 1_000_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The bits set in more than half of the shingles' XXH64 hashes (seed 42); 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs),
                         ">u8", len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``fingerprint``, as a signed long, of every text; null counts as empty."""
    def make():
        def work(texts: list[str]) -> list:
            made = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
            return [made.view(np.int64).tolist()]
        return work

    filled = docs.select(*keep, or_empty("text").alias("_text"))
    return map_values(filled, [*keep], "_text", "fingerprint long", make)


class VantagePointTree:
    """Finds all pairs of 64-bit numbers within a Hamming distance."""

    def __init__(self, values: np.ndarray, radius: int):
        self.values, self.radius = values, radius
        self.links = np.zeros((2, 0), np.int64)
        self.found, self.waiting = [], 0

    def search(self) -> np.ndarray:
        """A spanning forest of the links, as two rows of places in ``values``."""
        everything = np.arange(len(self.values))
        self._search(everything, everything)
        self._reduce()
        return self.links

    def _search(self, members: np.ndarray, queries: np.ndarray) -> None:
        """Link ``queries`` to the ``members`` of a branch, splitting it by distance to a vantage point."""
        if not len(queries):
            return
        if len(members) > LEAF_SIZE:
            vantage = self.values[members[0]]
            distances = np.bitwise_count(self.values[members] ^ vantage)
            middle = np.median(distances)
            near = distances <= middle
            if near.all():
                near = distances < middle
            if near.any():
                asked = np.bitwise_count(self.values[queries] ^ vantage).astype(int)
                inner, outer = int(distances[near].max()), int(distances[~near].min())
                self._search(members[near], queries[asked <= inner + self.radius])
                self._search(members[~near], queries[asked >= outer - self.radius])
                return
        for start in range(0, len(queries), max(1, LINKS_AT_A_TIME // len(members))):
            asked = queries[start:start + max(1, LINKS_AT_A_TIME // len(members))]
            close = np.bitwise_count(self.values[asked, None] ^ self.values[members]) <= self.radius
            rows, columns = np.nonzero(close & (asked[:, None] < members))
            self.found.append(np.stack([asked[rows], members[columns]]))
            self.waiting += len(rows)
            if self.waiting > LINKS_AT_A_TIME:
                self._reduce()

    def _reduce(self) -> None:
        """Replace the links so far by one from each number to the least that it reaches."""
        left, right = np.concatenate([self.links, *self.found], axis=1)
        labels = np.arange(len(self.values))
        while (labels[left] != labels[right]).any():
            least = np.minimum(labels[left], labels[right])
            np.minimum.at(labels, labels[left], least)
            np.minimum.at(labels, labels[right], least)
            while (labels[labels] != labels).any():
                labels = labels[labels]
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        self.links, self.found, self.waiting = np.stack([moved, labels[moved]]), [], 0


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect just the ``fingerprint`` values within ``max_distance`` bits."""
    if max_distance not in (0, 2):
        raise ValueError("middle points need an even distance of two bits at most")
    parts = max_distance + 1
    width = BITS // parts
    wanted = math.ceil(math.log2(max(1, distinct.count() / SHARD_SIZE)))
    bits = min(width, max(1, wanted))
    value = F.col("fingerprint")
    shards = [F.struct(F.lit(i).alias("part"),
                       F.shiftrightunsigned(value, BITS - i * width - bits)
                       .bitwiseAND(F.lit((1 << bits) - 1)).alias("shard")) for i in range(parts)]
    sent = distinct.select("fingerprint", F.inline(F.array(*shards)))
    large = store(sent.groupBy("part", "shard").count().where(F.col("count") > LARGEST_SHARD),
                  "large-shards").select("part", "shard")
    some_large = bool(large.take(1))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        left, right = VantagePointTree(values.view(np.uint64), max_distance).search()
        return pd.DataFrame({"a": values[left], "b": values[right]})

    small = sent.join(large, ["part", "shard"], "left_anti") if some_large else sent
    links = small.groupBy("part", "shard").applyInPandas(search, "a long, b long")
    if some_large:
        crowded = sent.join(large, ["part", "shard"], "left_semi").select("fingerprint").distinct()
        flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i)
                                                 for i in range(BITS if max_distance else 0)])
        middles = crowded.select("fingerprint", F.explode(
            F.transform(flips, lambda flip: value.bitwiseXOR(flip))).alias("middle"))
        least = middles.groupBy("middle").agg(F.min("fingerprint").alias("a"))
        links = links.union(middles.join(least, "middle").where("a != fingerprint")
                            .select("a", F.col("fingerprint").alias("b")))
    return links


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``max_distance`` bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``,
    the smallest id in the group, ``component``, a number that no other group
    has, and the columns named in ``keep``.  Texts of fewer words than a shingle
    hash as a whole; null, empty and blank texts have fingerprint zero and are
    linked like others.  A group without any id has a null ``component_id``.
    Other columns are ignored.
    """
    marked = store(fingerprints(docs, shingle, ("doc_id", *keep)), "simhash")
    first = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"),
                                                    F.count(F.lit(1)).alias("copies")), "simhash-first")
    reached = connected_components(near_links(first.select("fingerprint"), max_distance))
    known = first.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    known = known.where("copies > 1 or component is not null").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = known.join(least, "component").select("fingerprint", "component_id", "component")
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component", F.col("fingerprint")).alias("component"), *keep)
