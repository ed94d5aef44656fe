"""Read the recruiting tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema skips inference, and column pruning and filters still
    reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "submissions")


def jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "jobs")


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def cv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cv_files")


def cv_files_intl(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cv_files_intl")


def match_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_replies")
