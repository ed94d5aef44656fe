"""Null, blank and distinct counts of every column of the recruiting tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import trim_whitespace


def _cells(name: str, df: DataFrame) -> DataFrame:
    cells = []
    for field in df.schema.fields:
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        if is_text or isinstance(field.dataType, T.BinaryType):
            # Only a digest of texts and document bodies is shuffled.
            value = F.sha2(c.cast("binary"), 256)
        else:
            value = c.cast("string")
        blank = (trim_whitespace(c) == "") if is_text else F.lit(False)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                              F.coalesce(blank, F.lit(False)).alias("blank")))
    return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, nulls, blank texts and distinct values.

    Every cell becomes a (table, column, value) row; counting distinct values
    is a two-level aggregation whose first level combines map-side.
    """
    cells = reduce(DataFrame.unionByName, [_cells(n, df) for n, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value", "blank") \
                     .agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("table_name", "column_name")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("n_null"),
                 F.coalesce(F.sum(F.when(F.col("blank"), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("n_blank"),
                 F.count(F.when(F.col("value").isNotNull(), True)).alias("n_distinct")))
