"""Relational source: read a table over JDBC in parallel slices of its id range."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelens.schemas import SUBMISSIONS


def connection_settings(env: dict | None = None, sslmode: str = "require", **given) -> dict:
    """URL and properties for Spark's JDBC reader.

    ``host``, ``port``, ``dbname``, ``user`` and ``password`` come from the
    arguments, or else from the ``PG*`` variables that PostgreSQL's own tools read.
    """
    env = os.environ if env is None else env
    variables = {"host": "PGHOST", "port": "PGPORT", "dbname": "PGDATABASE", "user": "PGUSER", "password": "PGPASSWORD"}
    found = {name: given.get(name) or env.get(variable) for name, variable in variables.items()}
    server = f"{found['host'] or 'localhost'}:{found['port'] or 5432}"
    login = {name: found[name] for name in ("user", "password") if found[name]}
    return {"url": f"jdbc:postgresql://{server}/{found['dbname'] or ''}",
            "properties": {"driver": "org.postgresql.Driver", "sslmode": sslmode, **login}}


def slice_predicates(column: str, lower: int, upper: int, num_slices: int) -> list[str]:
    """WHERE clauses that split ``[lower, upper]`` into contiguous slices.

    The first slice also takes NULL ids and the last one everything above, so
    every row is read exactly once whatever the bounds or the slice count.
    """
    num_slices = max(1, int(num_slices))
    lower, upper = int(lower), int(upper)
    width = max(1, -(-(upper - lower + 1) // num_slices))
    cuts = [lower + i * width for i in range(1, num_slices) if lower + i * width <= upper]
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def _cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sliced(spark: SparkSession, url: str, table: str, properties: dict,
                schema: T.StructType, id_column: str, num_slices: int = 64) -> DataFrame:
    """Read ``table`` in ``num_slices`` parallel queries over ``id_column``.

    The bounds come from one aggregate query pushed to the database; each slice
    is a separate task, and the result is cast to the declared schema.
    """
    bounds = (spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b",
        properties=properties).first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        preds = ["1 = 1"]
    else:
        preds = slice_predicates(id_column, int(lo), int(hi), num_slices)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    return _cast_to_schema(df, schema)


def load_submissions(spark: SparkSession, num_slices: int = 64, table: str = "submissions",
                     **settings) -> DataFrame:
    """Every row of the submissions table, replays and nulls included, typed as declared."""
    conn = connection_settings(**settings)
    return read_sliced(spark, conn["url"], table, conn["properties"], SUBMISSIONS,
                       "submission_id", num_slices)
