"""JSON record staging between pipeline stages, and the append-only text report.

Records are written as JSON Lines with null fields kept, so that null and ''
stay apart on the way back.  The reader also accepts files holding one JSON
array of objects, as older staging files do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_records(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows of ``df`` as UTF-8 JSON Lines, keeping nulls and writing NaN as null.

    The files are compressed (LZ4), since the records of a job repeat its texts.
    """
    numbers = {name: F.when(~F.isnan(name), F.col(name)) for name, kind in df.dtypes if kind in ("float", "double")}
    (df.withColumns(numbers).write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("encoding", "UTF-8")
       .option("compression", "lz4")
       .json(path))


def read_records(spark: SparkSession, path: str, schema: T.StructType,
                 array_files: bool = False) -> DataFrame:
    """Read staged records with a declared schema.

    ``array_files=True`` reads files that each hold one JSON array of objects;
    otherwise one object per line.  Missing fields read as null.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("encoding", "UTF-8")
    if array_files:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def append_report(blocks: DataFrame, path: str, column: str = "block") -> None:
    """Append text blocks to a report folder; earlier runs stay in place.

    Each block is one record of the text output, so a block is never split,
    while blocks of one run may be spread over several part files.
    """
    blocks.select(column).write.mode("append").option("lineSep", "\n").text(path)
