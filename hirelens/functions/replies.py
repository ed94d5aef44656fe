"""Parse and classify scorer replies, each body once.

* ``ok``: ``results`` is an array of n >= 1 objects; it yields n score rows.
* ``empty``: an object without ``results``, or ``results`` is [], {} or "".
* ``malformed``: not JSON, '' or not an object at the top; ``results`` null, a
  number, a boolean, a non-empty string or object; or an array whose first
  non-object (null included) sits at position i, which yields i score rows.

Bodies are strict JSON that also allows bare NaN and Infinity and keeps the last
of repeated keys.  Spark's own reader accepts single quotes and text after the
end, and does not tell a string from an object inside an array, so parsing runs
in Arrow batches.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOMES = ["ok", "empty", "malformed"]
# Bodies whose parsed objects are held at once; they take many times the room of their text.
BODIES_AT_A_TIME = 500

# A string that counts as a number.
_DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)

RESULT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("consistency", T.DoubleType()),
    T.StructField("detailed_scoring", T.StringType())])
PARTS = T.StructType([
    T.StructField("outcome", T.StringType()), T.StructField("n_results", T.IntegerType()),
    T.StructField("model_version", T.StringType()), T.StructField("results", T.ArrayType(RESULT))])
_ARROW_PARTS = pa.struct([("outcome", pa.string()), ("n_results", pa.int32()), ("model_version", pa.string()), (
    "results", pa.list_(pa.struct([
    ("id", pa.string()), ("score", pa.float64()), ("confidence", pa.float64()), ("consistency", pa.float64()),
    ("detailed_scoring", pa.string())])))])


class WrittenNumber(float):
    """A number with a fraction or exponent that remembers how it was written."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def number_value(value) -> float | None:
    """A JSON number, or a string holding a decimal number; anything else is None."""
    if isinstance(value, str) and _DECIMAL.fullmatch(value) or (
            isinstance(value, (int, float)) and not isinstance(value, bool)):
        try:
            return float(value)
        except OverflowError:
            return float("inf") if value > 0 else float("-inf")
    return None


def encodable(text: str) -> str:
    """The text with lone surrogates, which UTF-8 cannot hold, replaced by question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def result_fields(item: dict) -> dict:
    """The score fields of one result object."""
    name, detail = item.get("id"), item.get("detailed_scoring")
    if name is not None and not isinstance(name, str):
        name = name.text if isinstance(name, WrittenNumber) else json.dumps(name, separators=(",", ":"))
    return {"id": None if name is None else encodable(name),
            **{key: number_value(item.get(key)) for key in ("score", "confidence", "consistency")},
            "detailed_scoring": None if detail is None else json.dumps(detail, separators=(",", ":"))}


def parse_reply(body: str | None) -> dict:
    """Outcome, number of score rows and their fields for one reply body, and the scorer's version, '' if unnamed."""
    malformed = {"outcome": "malformed", "n_results": 0, "model_version": "", "results": []}
    try:
        top = json.loads(body, parse_float=WrittenNumber)
    except (ValueError, TypeError, RecursionError):
        return malformed
    if not isinstance(top, dict):
        return malformed
    version = top.get("model_version")
    malformed["model_version"] = encodable(version) if isinstance(version, str) else ""
    found = top.get("results", [])
    if found in ([], {}, ""):
        return {**malformed, "outcome": "empty"}
    if not isinstance(found, list):
        return malformed
    n = next((i for i, item in enumerate(found) if not isinstance(item, dict)), len(found))
    return {**malformed, "outcome": "ok" if n == len(found) else "malformed", "n_results": n,
            "results": [*map(result_fields, found[:n])]}


@F.arrow_udf(PARTS)
def _parse(bodies: pa.Array) -> pa.Array:
    # Unlike pandas, Arrow keeps NaN apart from null.
    pieces = [pa.array([*map(parse_reply, bodies.slice(start, BODIES_AT_A_TIME).to_pylist())], _ARROW_PARTS)
              for start in range(0, max(len(bodies), 1), BODIES_AT_A_TIME)]
    return pa.concat_arrays(pieces)


def reply_parts(body: Column) -> Column:
    """Struct ``(outcome, n_results, model_version, results)`` for a reply body."""
    return _parse(body)


def top_score(results: Column) -> Column:
    """Greatest score among result elements, ignoring null and NaN; null when none."""
    scores = F.transform(results, lambda r: r.getField("score"))
    return F.array_max(F.filter(scores, lambda s: s.isNotNull() & ~F.isnan(s)))
