"""Fetch CV documents and extract their text as distributed jobs.

Fetchers and extractors are factories called once per partition on the
executors, so connections and parsers are built per task, never per row, and
can be swapped (a proxy, an object store, a PDF library).  The partition
count caps the number of concurrent downloads.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import normalize_cv_text
from hirelens.operators.cvs import url_host
from hirelens.operators.ordering import with_group_seq
from hirelens.plans.ledger import recorded_calls

FETCH_TIMEOUT_S = 60
# Calls that one task makes, and documents that it holds before passing them on.
CALLS_PER_TASK = 500
ROWS_AT_A_TIME = 16
# Downloads from one host at the same time.
CALLS_PER_HOST = 20

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

EXTRACTED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def http_fetcher(timeout: float = FETCH_TIMEOUT_S) -> Callable[[str], tuple]:
    """GET a URL; returns ``(http_status, content_type, body, error)``.

    HTTP 4xx and 5xx are failures that keep their status; a timeout or a
    connection error has no status.
    """
    import urllib.error
    import urllib.request

    def fetch(url: str):
        try:
            with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read(), None
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type") if e.headers else None, None, f"HTTP {e.code}"
        except Exception as e:
            # Every failure becomes an error row.
            return None, None, None, type(e).__name__
    return fetch


def spread_calls(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Deal rows out by the number of calls, as a few bytes may stand for hours of waiting.

    Wide rows should be dealt by distinct ``keys``; without, Spark sorts whole rows first.
    Neighbours in the order of the keys share a task, so what they have in common is
    compressed on its way.  ``rows`` is read once more to find even ranges, so it should be stored.
    """
    if not partitions:
        least = rows.sparkSession.sparkContext.defaultParallelism
        partitions = max(least, -(-rows.count() // CALLS_PER_TASK))
    return rows.repartitionByRange(partitions, *keys) if keys else rows.repartition(partitions)


def fetch_documents(urls: DataFrame, fetcher_factory: Callable[[], Callable] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Download each distinct URL once; one row per URL with status, bytes or error.

    Store the result before using it twice: the downloads run again each time
    the plan is evaluated.
    """
    factory = fetcher_factory or http_fetcher
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    distinct = spread_calls(distinct, partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for pdf in batches:
            for start in range(0, len(pdf), ROWS_AT_A_TIME):
                rows = []
                for url in pdf["url"][start:start + ROWS_AT_A_TIME]:
                    status, ctype, body, error = fetch(url)
                    rows.append((url, datetime.datetime.now(datetime.timezone.utc), status, ctype, body, error))
                yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields]).astype(
                    {"http_status": "Int32"})

    return distinct.mapInPandas(run, FETCHED)


def host_schedule(urls: DataFrame, per_host: int = CALLS_PER_HOST) -> DataFrame:
    """Distinct URLs with their ``host``, ``wave`` and ``lane``: a wave has one URL in each of a host's lanes.

    URLs without a host count as one host.
    """
    hosts = urls.select("url", url_host(F.col("url")).alias("host")).distinct()
    place = F.col("seq") - 1
    return with_group_seq(hosts, ["host"], [F.col("url")]).select(
        "url", "host", (F.floor(place / per_host) + 1).cast("int").alias("wave"), (place % per_host).cast("int").alias("lane"))


def fetch_by_host(schedule: DataFrame, ledger: str, fetcher_factory: Callable[[], Callable] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Download the URLs of a ``host_schedule``, never more of a host at once than it has lanes.

    A lane stays in one task, which calls its URLs one after another by wave, while
    the lanes of a large host spread over many tasks.  Answers go to the ledger
    at once, so a restarted run does not call their URLs again.
    """
    factory = fetcher_factory or http_fetcher
    if not partitions:
        partitions = max(schedule.sparkSession.sparkContext.defaultParallelism, -(-schedule.count() // CALLS_PER_TASK))

    def caller():
        fetch = factory()

        def call(row: dict) -> dict:
            status, content_type, body, error = fetch(row["url"])
            return {"url": row["url"], "fetched_at": datetime.datetime.now(datetime.timezone.utc), "http_status": status,
                    "content_type": content_type, "body": body, "error": error}
        return call

    dealt = schedule.repartition(partitions, "host", "lane").sortWithinPartitions("wave")
    return recorded_calls(dealt, ["url"], caller, FETCHED, ledger)


def utf8_extractor() -> Callable[[bytes, str | None], str]:
    """Text of a plain-text document; raises on bytes that are not UTF-8."""
    def extract(body: bytes, content_type: str | None) -> str:
        return body.decode("utf-8")
    return extract


class PdfReaderMissing(Exception):
    """A PDF came, but the library that reads them is not installed."""


def pdf_or_text_extractor() -> Callable[[bytes, str | None], str]:
    """PDF text through pdfminer, other documents as UTF-8 text.

    Without pdfminer on the executors a PDF raises ``PdfReaderMissing``.
    """
    from io import BytesIO
    try:
        from pdfminer.high_level import extract_text
    except ImportError:
        def extract_text(file):
            raise PdfReaderMissing

    def extract(body: bytes, content_type: str | None) -> str:
        if body[:5] == b"%PDF-":
            return extract_text(BytesIO(body))
        return body.decode("utf-8")
    return extract


def extract_documents(fetched: DataFrame, extractor_factory: Callable[[], Callable] | None = None
                      ) -> DataFrame:
    """Per fetched URL: normalised text, or null text with an error.

    Extraction runs in Arrow batches on the executors; normalisation runs as
    native expressions afterwards.  Error messages never carry document text.
    """
    factory = extractor_factory or pdf_or_text_extractor

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract = factory()
        for pdf in batches:
            rows = []
            for url, status, ctype, body, error in zip(pdf["url"], pdf["http_status"],
                                                        pdf["content_type"], pdf["body"], pdf["error"]):
                if error is not None and not (isinstance(error, float)):
                    rows.append((url, None, str(error)))
                elif pd.isna(status) or int(status) != 200 or body is None:
                    rows.append((url, None, f"HTTP {status}" if not pd.isna(status) else "no reply"))
                else:
                    try:
                        rows.append((url, extract(bytes(body), ctype), None))
                    except Exception as e:
                        # A broken document is a failed row.
                        rows.append((url, None, type(e).__name__))
            yield pd.DataFrame(rows, columns=["url", "raw_text", "error"])

    out = fetched.select("url", "http_status", "content_type", "body", "error").mapInPandas(run, EXTRACTED)
    return out.select("url", F.when(F.col("error").isNull(), normalize_cv_text(F.col("raw_text")))
                      .alias("text"), "error")
