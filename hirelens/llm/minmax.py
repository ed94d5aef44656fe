"""Near copies by min-max hashing of word shingles, confirmed on the full sets.

Each permutation of the shingle hashes gives two signature values, the smallest
and the largest, so a text needs half as many permutations.  The values are
dealt into bands; texts that agree on a band meet in its bucket.  At a likeness
of 0.8, one pair in 16,000 meets nowhere, and most of those are linked through
other copies.

Not all pairs that meet are compared.  First every text is compared with one
other, the one that comes first in most of its buckets, which joins most of a large
group.  Then only texts that still lie in different groups are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hirelens.llm.components import connected_components
from hirelens.operators.joins import spread_join
from hirelens.llm.texts import map_values, or_empty, store
from hirelens.llm.windows import hash_windows, hash_words, mix

SHINGLE = 2
BANDS = 32
BAND_VALUES = 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
SEED = 42


def shingle_set(text: str) -> np.ndarray:
    """The distinct hashes of a text's shingles, ascending; texts of fewer words are one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = hash_words(words)
    return np.unique(hash_windows(hashes, SHINGLE) if len(words) >= SHINGLE else hashes)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set, none of them empty: the least and the greatest value under each permutation."""
    random = np.random.default_rng(SEED)
    # Multiplying by an odd number and adding another permutes the 64-bit numbers.
    factors, offsets = random.integers(0, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64)
    everything = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i, (factor, offset) in enumerate(zip(factors * np.uint64(2) + np.uint64(1), offsets)):
        moved = everything * factor + offset
        found[:, 2 * i] = np.minimum.reduceat(moved, starts)
        found[:, 2 * i + 1] = np.maximum.reduceat(moved, starts)
    return found


def bucket_names(found: np.ndarray) -> np.ndarray:
    """One bucket per band and row; a band takes its values from different permutations."""
    names = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for i in range(BAND_VALUES):
        names = mix(names, found[:, i * BANDS:(i + 1) * BANDS])
    return names


def mark_sets(docs: DataFrame) -> DataFrame:
    """Each text's ``n_shingles``, the ``digest`` of its set, and its ``buckets``, none for an empty set."""
    def make():
        def work(texts: list[str]) -> list:
            sets = [*map(shingle_set, texts)]
            full = [s for s in sets if len(s)]
            names = iter(bucket_names(signatures(full)).view(np.int64) if full else ())
            return [[*map(len, sets)], [xxh3_128_digest(s.tobytes()) for s in sets],
                    [next(names) if len(s) else [] for s in sets]]
        return work

    return map_values(docs, ["doc_id"], "text", "n_shingles long, digest binary, buckets array<long>", make)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node``, ``n`` and ``shingles`` of the wanted sets, given as ``node, first, digest``."""
    def make():
        def work(texts: list[str]) -> list:
            sets = [*map(shingle_set, texts)]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            return [[xxh3_128_digest(s.tobytes()) for s in sets],
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))]
        return work

    holders = docs.join(wanted.select("first").distinct(), docs["doc_id"].eqNullSafe(F.col("first")), "left_semi")
    made = map_values(holders, [], "text", "digest binary, shingles array<long>", make)
    return made.join(wanted, "digest").dropDuplicates(["node"]).select("node", F.size("shingles").alias("n"), "shingles")


def alike(percent: int) -> Column:
    """Whether the sets of two joined rows, the second one's columns prefixed ``other_``, share enough."""
    n, other = F.col("n"), F.col("other_n")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    # Sets of very different sizes need no look inside.
    return (100 * F.least(n, other) >= percent * F.greatest(n, other)) & (100 * shared >= percent * (n + other - shared))


def others(sets: DataFrame, *keep: str) -> DataFrame:
    return sets.select(*keep, F.col("node").alias("other_node"), F.col("n").alias("other_n"),
                       F.col("shingles").alias("other_shingles"))


def links_to_first(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` of texts to the one that comes first in most of their buckets."""
    first = met.groupBy("bucket").agg(F.min("node").alias("lead"))
    leads = spread_join(met, first, "bucket", "node").where("node != lead").groupBy("node", "lead").agg(
        F.count(F.lit(1)).alias("times"))
    likeliest = leads.groupBy("node").agg(F.max_by("lead", F.struct("times", -F.col("lead"))).alias("lead"))
    asked = store(likeliest.join(sets, "node"), "minmax-first")
    led = spread_join(asked, others(sets, F.col("node").alias("lead")), "lead", "node")
    return led.where(alike(percent)).select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def links_between_groups(met: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between texts of different groups that meet in some bucket.

    ``groups`` has a row ``node, component`` for each linked text.  A bucket's
    texts outside its largest group are compared with all texts of that group,
    and with those of the other groups in the bucket.
    """
    grouped = store(sets.select("node").join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "minmax-groups")
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    ranked = spread_join(grouped, sizes, "component", "node").select("node", F.struct("size", "component").alias("group"))
    placed = store(met.join(ranked, "node"), "minmax-placed")
    largest = placed.groupBy("bucket").agg(F.max("group").alias("largest"))
    outside = store(spread_join(placed, largest, "bucket", "node").where("group < largest"), "minmax-outside")

    asking = outside.select("node", F.col("largest.component").alias("component")).distinct().join(sets, "node")
    members = store(others(sets, "node").join(grouped, "node").drop("node"), "minmax-members")
    with_largest = spread_join(members, asking, "component", "other_node").where(alike(percent))

    several = outside.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where(
        "least < most").select("bucket")
    rest = store(outside.join(several, "bucket").select("bucket", "node", "group").join(sets, "node"), "minmax-rest")
    peers = others(rest, "bucket", F.col("group").alias("other_group"))
    with_peers = spread_join(rest, peers, "bucket", "node").where((F.col("group") < F.col("other_group")) & alike(percent))
    ends = F.col("node").alias("a"), F.col("other_node").alias("b")
    return with_largest.select(*ends).union(with_peers.select(*ends))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group texts whose sets of two-word shingles are linked by steps of at least ``percent`` likeness.

    Likeness is the size of the intersection over that of the union; case counts
    only outside A to Z.  Returns ``doc_id``, ``n_shingles``, ``component_id``,
    the smallest id in the group, and ``kept``, true for the document with that id.

    Null and blank texts have no shingles and are linked with nothing.  A group
    without any id has a null ``component_id`` and is kept whole.  Different texts
    under one id are grouped on their own; equal rows are all kept or none.  An
    empty table gives no rows.  Other columns are ignored.
    """
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    marked = store(mark_sets(texts), "minmax-sets")
    # Texts with equal sets count as one from here on.
    classes = store(marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("buckets").alias("buckets"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "minmax-classes")
    buckets = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    met = store(buckets.join(shared, "bucket"), "minmax-buckets")
    wanted = classes.select("node", "first", "digest").join(met.select("node").distinct(), "node")
    sets = store(shingle_sets(texts, wanted), "minmax-shingles")
    links = store(links_to_first(met, sets, percent), "minmax-links")
    more = links_between_groups(met, sets, connected_components(links), percent)
    groups = connected_components(links.unionByName(store(more, "minmax-links")))
    named = store(classes.join(groups, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")), "minmax-named")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = spread_join(named, least, "component", "digest").select("digest", "component_id")
    found = spread_join(marked.select("doc_id", "n_shingles", "digest"), ids, "digest", "doc_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
