"""The corpus operators over a folder of Parquet tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    bpe, credentials, filter_audit, minmax, order_minhash, packing, pages, personal, quality, simhash,
    substrings)
from hirelens.llm.texts import read_documents, read_labels


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts that decide it."""
    docs = read_documents(spark, base_dir).select("doc_id", "text", "lang")
    return quality.judge(docs, read_labels(spark, base_dir), drop=("text",)).drop("lang")


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every text and its edited copy, and how near they are."""
    return order_minhash.compare_with_edits(read_documents(spark, base_dir))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts and a digest of the main kinds."""
    base = [k.name for k in personal.KINDS if k.base]
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    found = personal.find_personal_data(read_documents(spark, base_dir))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
                        F.sha2(personal.listed(F.filter("found", lambda s: s.kind.isin(base))), 256)
                        .alias("base_sha256"), personal.listed(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_documents(spark, base_dir), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    encoded = bpe.encode_documents(read_documents(spark, base_dir), vocabulary_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier ones, and what is left."""
    cut = substrings.remove_duplicate_substrings(read_documents(spark, base_dir), width=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    groups = simhash.near_duplicate_groups(read_documents(spark, base_dir), shingle=3, max_distance=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where secrets stand in every document, with counts and a digest of those that patterns find."""
    base = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    found = credentials.find_secrets(read_documents(spark, base_dir))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
                        F.sha2(personal.listed(F.filter("found", lambda s: s.kind.isin(base))), 256)
                        .alias("base_sha256"), personal.listed(F.col("found")).alias("spans"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.extract_main_text(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes per language, in every order in which they can be applied."""
    return filter_audit.audit_filters(read_documents(spark, base_dir), read_labels(spark, base_dir))


def alike_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of documents with at least 80 % of their word pairs in common that each belongs to."""
    return minmax.near_duplicate_groups(read_documents(spark, base_dir), percent=80)
