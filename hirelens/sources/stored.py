"""Stored tables kept as a log of changes.

A change adds its rows as a new folder of Parquet files, then a version: a small
file that names the folders which make up the table from then on.  Neither is
ever changed afterwards.  A write that breaks off before its version is there
leaves the table as it was, and readers of an older version are not disturbed.

Reading combines all rows of a key.  To keep that cheap, neighbouring folders are
merged once the newer ones have grown as large as the older one.  So a batch writes
about its own size, while the number of folders, and of times that a row is
written again, grows with the logarithm of the table.

    <table>/changes/<name>/part-*.parquet
    <table>/versions/<number>.json      [{"folder": "<name>", "rows": <number>}, ...]

Folders that no recent version names stay until the table's owner removes them;
``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources import manifests

# Numbers the folders of a reading, so that the newest row of a key can be told.
CHANGE = "_change"

Combine = Callable[[DataFrame], DataFrame]


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(name[:-5]) for name in manifests.names(spark, f"{table}/versions") if name.endswith(".json")
                  and name[:-5].isdigit())


def _version_file(table: str, number: int) -> str:
    return f"{table}/versions/{number:012d}.json"


def live_folders(spark: SparkSession, table: str) -> tuple[int, list[dict]]:
    """The latest version's number, 0 before the first change, and its folders, oldest first."""
    found = _versions(spark, table)
    if not found:
        return 0, []
    return found[-1], json.loads(manifests.read_text(spark, _version_file(table, found[-1])))


def add_version(spark: SparkSession, table: str, number: int, folders: list[dict]) -> bool:
    """Publish a version in one step; False if another writer has published that number."""
    return manifests.publish(spark, _version_file(table, number), json.dumps(folders))


def _write_folder(rows: DataFrame, table: str) -> dict:
    name = uuid.uuid4().hex
    rows.write.parquet(f"{table}/changes/{name}")
    return {"folder": name, "rows": rows.sparkSession.read.parquet(f"{table}/changes/{name}").count()}


def _read_folders(spark: SparkSession, table: str, folders: list[dict]) -> DataFrame:
    """All rows of the folders, with the place of their folder as ``CHANGE``."""
    parts = [spark.read.parquet(f"{table}/changes/{folder['folder']}").withColumn(CHANGE, F.lit(i))
             for i, folder in enumerate(folders)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_stored(spark: SparkSession, table: str, combine: Combine) -> DataFrame:
    """The table's current rows, one for each key."""
    return combine(_read_folders(spark, table, live_folders(spark, table)[1])).drop(CHANGE)


def update_stored(spark: SparkSession, table: str, updates: DataFrame, combine: Combine) -> None:
    """Add rows to the table, which need not exist yet.

    ``combine`` turns the rows of several changes into one row per key; it must
    give the same whatever neighbouring changes are combined first.  If two writers
    meet, both changes are kept.
    """
    added = _write_folder(updates, table)
    while True:
        number, folders = live_folders(spark, table)
        if add_version(spark, table, number + 1, [*folders, added]):
            break
    merge_folders(spark, table, combine)


def merge_folders(spark: SparkSession, table: str, combine: Combine) -> None:
    """Merge the newest folders while they hold as many rows as the one before them."""
    number, folders = live_folders(spark, table)
    start = len(folders) - 1
    while start > 0 and sum(f["rows"] for f in folders[start:]) >= folders[start - 1]["rows"]:
        start -= 1
    if start < len(folders) - 1:
        merged = _write_folder(combine(_read_folders(spark, table, folders[start:])).drop(CHANGE), table)
        # If another writer came first, its change stays in place and a later call merges.
        add_version(spark, table, number + 1, [*folders[:start], merged])


def newest_rows(keys: list[str]) -> Combine:
    """Combine changes by keeping each key's newest row; null is a key like any other."""
    def combine(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c != CHANGE]
        newest = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
            F.max_by(F.struct(*columns), CHANGE).alias("_row"))
        return newest.select("_row.*")
    return combine


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, keys: list[str]) -> None:
    """Upsert whole rows: a key's new row replaces its stored one."""
    update_stored(spark, table, rows, newest_rows(keys))


def replace_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Publish ``rows`` as the whole table; readers see the old rows or the new ones, never a mixture."""
    added = _write_folder(rows, table)
    while not add_version(spark, table, live_folders(spark, table)[0] + 1, [added]):
        pass


def read_whole(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a table that is only ever replaced; None before the first time."""
    folders = live_folders(spark, table)[1]
    return _read_folders(spark, table, folders).drop(CHANGE) if folders else None


def unused_folders(spark: SparkSession, table: str, versions: int = 1) -> list[str]:
    """Folders that none of the latest ``versions`` versions needs.

    A change that is being written is among them until its version is there.
    """
    used = {folder["folder"] for number in _versions(spark, table)[-versions:] for folder in json.loads(
        manifests.read_text(spark, _version_file(table, number)))}
    return sorted(f"{table}/changes/{name}" for name in manifests.names(spark, f"{table}/changes") if name not in used)
