"""Runs that can be taken up again at their first unfinished stage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.sources import manifests
from hirelens.sources.records import read_records, write_records


class Run:
    """A folder with the results of a run's stages and a note for each finished one.

    A stage writes to a folder of its own, which counts once the note names it.
    Opening the folder again with the same settings goes on from there; other
    settings are refused, since their results would not fit together.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: dict):
        self.spark, self.folder = spark, folder
        written = json.dumps(settings, sort_keys=True)
        if not manifests.publish(spark, f"{folder}/finished/settings.json", written):
            before = manifests.read_text(spark, f"{folder}/finished/settings.json")
            if before != written:
                raise ValueError(f"{folder} holds a run with other settings: {before}")

    def stage(self, name: str, make: Callable[[], DataFrame], records: StructType | None = None) -> DataFrame:
        """The stage's stored result, made first if it is not there yet.

        ``records`` is the schema of a result that is stored as JSON records.
        """
        note = f"{self.folder}/finished/{name}.json"
        if f"{name}.json" not in manifests.names(self.spark, f"{self.folder}/finished"):
            result, path = make(), f"{self.folder}/{name}/{uuid.uuid4().hex}"
            write_records(result, path) if records else result.write.parquet(path)
            manifests.publish(self.spark, note, path)
        path = manifests.read_text(self.spark, note)
        return read_records(self.spark, path, records) if records else self.spark.read.parquet(path)
