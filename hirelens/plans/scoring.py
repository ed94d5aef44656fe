"""Send scoring requests to the external scorer as a distributed job.

The transport is a factory called once per partition on the executors; the
default POSTs JSON with a timeout.  The endpoint must be reachable from the
executors: "localhost" means each executor's own host.  Calls are
at-least-once under task retries, so every reply carries the pair key and
the stored reply table is the single source for everything downstream.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.plans.documents import spread_calls
from hirelens.plans.ledger import recorded_calls

DEFAULT_ENDPOINT = "http://localhost:8080/match"
REQUEST_TIMEOUT_S = 60

SENT = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def http_transport(endpoint: str = DEFAULT_ENDPOINT, timeout: float = REQUEST_TIMEOUT_S
                   ) -> Callable[[str], tuple]:
    """POST one JSON request; returns ``(http_status, body, error)``."""
    import urllib.error
    import urllib.request

    def send(request: str):
        req = urllib.request.Request(endpoint, data=request.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            # A refused connection or a timeout becomes an error row for the pair.
            return None, None, type(e).__name__
    return send


def send_recorded(requests: DataFrame, ledger: str, transport_factory: Callable[[], Callable] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Like ``send_requests``, with each answer on record at once: a pair in the ledger is not sent again."""
    factory = transport_factory or http_transport

    def caller():
        send = factory()

        def call(row: dict) -> dict:
            started, at = time.monotonic(), datetime.datetime.now(datetime.timezone.utc)
            status, body, error = send(row["request"])
            return {"person_id": row["person_id"], "job_id": row["job_id"], "requested_at": at, "http_status": status,
                    "body": body, "latency_ms": int((time.monotonic() - started) * 1000), "error": error}
        return call

    rows = spread_calls(requests.select("person_id", "job_id", "request"), partitions, "job_id", "person_id")
    return recorded_calls(rows, ["person_id", "job_id"], caller, SENT, ledger)


def send_requests(requests: DataFrame, transport_factory: Callable[[], Callable] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """One call per ``(person_id, job_id, request)`` row; status, body, latency or error.

    Store the result before branching on it, so no pair is sent twice.
    """
    factory = transport_factory or http_transport
    rows = spread_calls(requests.select("person_id", "job_id", "request"), partitions, "job_id", "person_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = factory()
        for pdf in batches:
            out = []
            for person_id, job_id, request in zip(pdf["person_id"], pdf["job_id"], pdf["request"]):
                started = time.monotonic()
                at = datetime.datetime.now(datetime.timezone.utc)
                status, body, error = send(request)
                out.append((person_id, job_id, at, status, body,
                            int((time.monotonic() - started) * 1000), error))
            yield pd.DataFrame(out, columns=[f.name for f in SENT.fields]).astype(
                {"http_status": "Int32", "latency_ms": "Int32"})

    return rows.mapInPandas(run, SENT)


def as_reply_log(sent: DataFrame) -> DataFrame:
    """Stored calls shaped like the reply log, with a stable id per call."""
    replied = sent.where(F.col("http_status").isNotNull())
    reply_id = F.xxhash64("person_id", "job_id", "requested_at", "body")
    return replied.select(reply_id.alias("reply_id"), "person_id", "job_id", "requested_at",
                          "http_status", "body", "latency_ms")
