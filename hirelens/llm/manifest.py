"""A Merkle tree over a dataset, with a proof for every document.

Documents are the leaves, in one tree per source; the sources' roots are the
leaves of a last tree, whose root stands for the whole dataset.  Whoever knows
that root can check a copy of one document with the digests beside its way up.

Those digests are gathered by pointer jumping.  A node first knows its parent
and the digests of its siblings.  Joining the table with itself doubles the
distance to the ancestor that each node knows, and strings the digests together,
until all reach the root: three joins serve a tree of 16^8 documents.  Leaves
travel as whole runs of siblings, so the joins see one row for 16 of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import spread_join
from hirelens.llm.texts import store
from hirelens.operators.ordering import with_order_seq

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Siblings under one parent.
RUN = 16
# Name of the tree over the sources; the others are "n" for null and "s" and the source, so null comes first.
TOP = "top"
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    """The SHA-256 of a text, as lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def leaf_digest(text: str = "text") -> Column:
    """The digest of a document's fields: each with its length in bytes, or ``-`` for null.

    ``text`` names the column to take for its text.
    """
    def written(column: str) -> Column:
        value = F.col(column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*[written(text if name == "text" else name) for name in FIELDS]))


def beside(digests: Column, at: Column) -> Column:
    """The digests left and right of one place in a run, counted from 0."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("right"))


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes one level up, with their ``children`` in order.

    ``place`` counts a tree's nodes from 0 and ``width`` is their number.  A node
    that is alone in its tree is its root and passes its digest on.
    """
    child = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "width")])
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place")).agg(
        F.array_sort(F.collect_list(child)).alias("children"), F.max("width").alias("below"))
    digests = F.col("children.digest")
    return grouped.select(
        F.concat_ws("/", F.lit(level), "place", "tree").alias("node"), "tree", "place",
        F.ceil(F.col("below") / RUN).alias("width"),
        F.when(F.col("below") == 1, digests[0]).otherwise(digest(F.array_join(digests, ""))).alias("digest"),
        (F.col("below") == 1).alias("alone"), "children")


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build all levels above ``nodes``.

    Returns the ways from each node to its parent, ``node, up, steps``, one table
    per level, and the roots.
    """
    ways, roots, level = [], nodes.where("width = 1"), 1
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        level, widest = level + 1, -(-widest // RUN)
        above = store(parents(nodes.where("width > 1"), level), "manifest-level")
        ways.append(above.select(F.col("node").alias("up"), F.col("children.digest").alias("digests"),
                                 F.posexplode("children").alias("at", "child")).select(
            "child.node", "up", F.array(beside(F.col("digests"), F.col("at"))).alias("steps")))
        nodes = above.select("node", "tree", "place", "width", "digest")
        roots = roots.unionByName(nodes.where("width = 1"))
    return ways, roots


def ways_to_root(levels: list[DataFrame]) -> DataFrame:
    """Every node's way to the root, from the ways between neighbouring levels."""
    ways = store(reduce(DataFrame.unionByName, levels), "manifest-ways")
    reach = 1
    while reach < len(levels):
        onward = ways.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"))
        # Few nodes are ancestors of all others, so these are spread over tasks.
        joined = spread_join(ways, onward, "up", "node", "left")
        ways = store(joined.select("node", F.coalesce("further", "up").alias("up"), F.concat(
            "steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps")), "manifest-ways")
        reach *= 2
    return ways


def build_manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document's ``doc_id``, ``leaf``, ``subroot`` of its source, ``root`` and ``proof``.

    The proof lists, from the leaf up, the digests left and right of the way;
    see ``fold``.  A source's documents are ordered by id, then by leaf; nulls
    come first and are written differently from ''.  A document that is alone in
    a dataset is its root and has an empty proof.  Repeated rows are leaves of
    their own.  An empty table gives no rows.  The columns named in ``keep`` are
    returned too, others are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("n"))
    leaves = store(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"), *keep), "manifest-leaves")
    ordered = with_order_seq(leaves, [F.col("tree"), F.col("doc_id"), F.col("digest")])
    sizes = ordered.groupBy("tree").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("width"))
    placed = spread_join(ordered, sizes, "tree", "seq").select(
        "tree", (F.col("seq") - F.col("first")).alias("place"), "width", "doc_id", "digest", *keep)
    bottom = store(parents(placed, 1), "manifest-runs")
    ways, subroots = climb(bottom.select("node", "tree", "place", "width", "digest"))
    subroots = store(subroots, "manifest-subroots")
    sources = with_order_seq(subroots, [F.col("tree")])
    more, root = climb(sources.select("node", F.lit(TOP).alias("tree"), (F.col("seq") - 1).alias("place"),
                                      F.lit(subroots.count()).alias("width"), "digest"))
    top = root.select("digest").first()
    none = F.array().cast(STEPS)
    runs = spread_join(bottom, subroots.select("tree", F.col("digest").alias("subroot")), "tree", "place")
    if ways or more:
        runs = runs.join(ways_to_root(ways + more).select("node", "steps"), "node", "left")
    else:
        runs = runs.withColumn("steps", none)
    rows = runs.select("subroot", "alone", "steps", F.col("children.digest").alias("digests"),
                       F.posexplode("children").alias("at", "child"))
    first = F.when(F.col("alone"), none).otherwise(F.array(beside(F.col("digests"), F.col("at"))))
    return rows.select("child.doc_id", F.col("child.digest").alias("leaf"), "subroot",
                       F.lit(top[0] if top else None).cast("string").alias("root"),
                       F.concat(first, F.coalesce("steps", none)).alias("proof"),
                       *[F.col("child")[c].alias(c) for c in keep])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda reached, step: digest(F.concat(step["left"], reached, step["right"])))


def verify_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Check a copy of every document's text, in the column ``copy``, against the dataset's manifest.

    Returns the columns of ``build_manifest`` with a digest of the proof for the
    proof itself, ``folded_root``, the root that follows from the copy, and
    ``verified``, whether it is the true one.
    """
    marked = docs.withColumn("_copy", leaf_digest(copy))
    beside_way = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return build_manifest(marked, ("_copy",)).select(
        "doc_id", "leaf", "subroot", "root", digest(beside_way).alias("proof_sha256"),
        fold(F.col("_copy"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
