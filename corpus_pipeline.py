"""A corpus on its way to training: filter, remove copies and repeats, redact, pack.

``run(spark, folder)`` takes the folder's documents through all stages.  Every
stage is a function of (spark, docs, folder); its result is written and read
again, so a lost executor never repeats an earlier stage.  All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import credentials, packing, quality, simhash, substrings
from hirelens.llm.queries import vocabulary_path
from hirelens.llm.texts import or_empty, read_documents, read_labels, store

# Stands for a missing id; the largest of all, so that documents with an id come first.
NO_ID = (1 << 63) - 1


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    judged = quality.judge(held(docs, "doc_id", "text", "lang"), read_labels(spark, folder), drop=("text",))
    return judged.where("kept").select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id come last.  Different texts under one id are
    documents of their own; of equal rows one stays.
    """
    rows = held(docs, "text").select(
        F.coalesce("_row.doc_id", F.lit(NO_ID)).alias("doc_id"), "text",
        F.xxhash64(or_empty("text")).alias("version"), "_row")
    groups = simhash.near_duplicate_groups(rows, shingle=3, max_distance=2, keep=("version",))
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "version")).alias("first")).select("first.*")
    kept = rows.drop("text").join(first, ["doc_id", "version"], "left_semi")
    return kept.dropDuplicates(["doc_id", "version"]).select("_row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; other texts stay as they are."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_others")
    cut = substrings.remove_duplicate_substrings(
        docs.select("doc_id", "text", others), width=50, keep=("text", "_others"))
    row = F.struct(*["text" if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns])
    return with_text(cut.withColumn("_row", row), F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark."""
    found = credentials.find_secrets(held(docs, "text"), keep=("_row",))
    return with_text(found, F.when(F.size("found") > 0, credentials.redact("_row.text")).otherwise(F.col("_row.text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, vocabulary_path())


def held(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and each row as it is in ``_row``, where no result can clash with it."""
    return docs.select(*needed, F.struct(*docs.columns).alias("_row"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The rows in ``_row`` with another text, and its length where they have one."""
    rows = docs.withColumn("_text", text).select("_row.*", "_text")
    changed = rows.withColumn("text", F.col("_text")).drop("_text")
    if "n_chars" in changed.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(rows.schema["n_chars"].dataType))
    return changed


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
