"""Small text files that appear whole or not at all, on whatever file system Spark writes to."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in a folder; none if it does not exist."""
    path, files = _hadoop(spark, folder)
    return [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` in one step; False, and no change, if it exists."""
    target, files = _hadoop(spark, path)
    files.mkdirs(target.getParent())
    draft, _ = _hadoop(spark, f"{target.getParent()}/.{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        # Without options, renaming never replaces a file.
        context.rename(draft, target, spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            files.delete(draft, False)
            return False
        raise
    return True
