"""Human-readable score blocks, printed the way Python prints parsed JSON values.

Formatting follows Python's notation (None, True, 87.0, nan, {'k': v}), which
has no Spark equivalent; it runs as a vectorised pandas UDF that returns all
blocks of one reply as an array.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.replies import encodable

RULE = "-" * 40
FIELDS = [("ID", "id"), ("Score", "score"), ("Confidence", "confidence"),
          ("Consistency", "consistency"), ("Detailed Scoring", "detailed_scoring")]


def score_block(item: dict) -> str:
    """Five labelled lines and a rule for one result object."""
    lines = "".join(f"{label}: {item.get(key)}\n" for label, key in FIELDS)
    return lines + RULE


def raw_block(body: str) -> str:
    return f"Response text: {body}\n{RULE}"


def render_reply(body: str, outcome: str, n: int) -> list:
    blocks = [score_block(item) for item in json.loads(body)["results"][:n]] if n else []
    if outcome == "malformed":
        blocks.append(raw_block(body))
    return [*map(encodable, blocks)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _render(body: pd.Series, outcome: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([render_reply(b, o, int(k)) for b, o, k in zip(body, outcome, n)])


def reply_blocks(body: Column, outcome: Column, n_results: Column) -> Column:
    """Array of text blocks for one reply: score blocks, then a raw block if malformed."""
    return _render(body, outcome, n_results)
