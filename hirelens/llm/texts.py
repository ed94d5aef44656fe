"""Shared helpers: reading documents and running Arrow-batched text functions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.session import run_folder

# Rows turned into Python objects at a time; bounds a task's memory when texts are long.
ROWS_AT_A_TIME = 256


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of labelled documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later stages start from the files, so a lost executor never repeats the work.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_values(df: DataFrame, keep: list[str], value: str, fields: str,
               make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """The ``keep`` columns and new ``fields`` computed from the column ``value`` in Arrow batches.

    ``make()`` is called once per task and returns a function from a list of
    values to one list or Arrow array per field.  A kept column with the name
    of a new field is left out.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.names]
    source = df.select(*[df[c] for c in kept], df[value].alias("_value"))
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        types = None
        for whole in batches:
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_schema
                types = to_arrow_schema(new).types
            for start in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(start, ROWS_AT_A_TIME)
                made = work(batch.column(len(kept)).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                          for x, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + arrays, names=names)

    return source.mapInArrow(run, schema)


def once_per_worker(name: str, path: str, load: Callable[[str], object]) -> object:
    """What ``load`` makes of a file, kept for all tasks of a Python worker.

    Tasks bring this package's code with them, so its own modules are new in each;
    the values are kept in a module that belongs to the worker.
    """
    kept = sys.modules.setdefault("_loaded_files", ModuleType("_loaded_files")).__dict__
    if (name, path) not in kept:
        kept[name, path] = load(path)
    return kept[name, path]


def or_empty(column: str) -> F.Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
