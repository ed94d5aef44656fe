"""Near-duplicate job postings by MinHash with banding, verified exactly.

A posting's set is its distinct runs of five consecutive words of the
cleaned, lower-cased description.  Postings with identical sets are grouped
first, so a posting copied many times costs one signature.  Distinct sets get
a MinHash signature; postings sharing any band of ``rows_per_band`` values
become candidates, and every candidate pair is verified with the exact
Jaccard similarity of the two word-run sets.  With 20 bands of 5 rows a pair
at similarity 0.8 is found with probability above 0.999.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import clean_text

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5
_PRIME = (1 << 31) - 1


def words_of(description) -> F.Column:
    """Words of the cleaned, lower-cased text, split on spaces."""
    return F.split(F.lower(clean_text(description)), " ")


def word_runs(words) -> F.Column:
    """Distinct runs of five consecutive words, sorted; null below five words.

    The runs come from zipping five shifted slices of the word array, so the
    word array is evaluated a fixed number of times per posting.
    """
    n = F.size(words) - (SHINGLE_WORDS - 1)
    length = F.greatest(n, F.lit(0))
    shifted = [F.slice(words, k + 1, length).alias(f"w{k}") for k in range(SHINGLE_WORDS)]
    zipped = F.arrays_zip(*shifted)
    runs = F.transform(zipped, lambda s: F.concat_ws(" ", *[s[f"w{k}"] for k in range(SHINGLE_WORDS)]))
    return F.when(n >= 1, F.array_sort(F.array_distinct(runs)))


def _coefficients(n: int, seed: int = 7):
    rng = np.random.default_rng(seed)
    return (rng.integers(1, _PRIME, size=n, dtype=np.int64),
            rng.integers(0, _PRIME, size=n, dtype=np.int64))


def _band_hashes(bands: int, rows: int, seed: int = 7):
    a, b = _coefficients(bands * rows, seed)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def band_hashes(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            x = np.asarray(h, dtype=np.int64) % _PRIME
            sig = ((a[:, None] * x[None, :] + b[:, None]) % _PRIME).min(axis=1)
            bands_sig = sig.reshape(bands, rows)
            out.append([int(hash(tuple(row.tolist())) & 0x7FFFFFFFFFFFFFFF) for row in bands_sig])
        return pd.Series(out)

    return band_hashes


def near_duplicate_job_postings(jobs: DataFrame, threshold: float = 0.7, bands: int = BANDS,
                                rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs ``id_a < id_b`` with exact Jaccard similarity of at least ``threshold``."""
    words = jobs.select("id", words_of(F.col("description")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    sets = words.select("id", word_runs(F.col("words")).alias("runs")).withColumn("set_key", F.xxhash64("runs"))
    groups = sets.groupBy("set_key").agg(F.first("runs").alias("runs"), F.collect_list("id").alias("ids")).persist()
    hashed = groups.select("set_key", F.transform("runs", lambda r: F.xxhash64(r)).alias("_h"))
    banded = hashed.select("set_key", F.posexplode(_band_hashes(bands, rows_per_band)(F.col("_h")))
                           .alias("band", "bucket")).persist()
    left = banded.select(F.col("set_key").alias("key_a"), "band", "bucket")
    right = banded.select(F.col("set_key").alias("key_b"), "band", "bucket")
    # Spark takes arrays for small when it plans, so joins that may broadcast would send all sets through the driver.
    candidates = (left.join(right.hint("merge"), ["band", "bucket"])
                  .where(F.col("key_a") < F.col("key_b"))
                  .select("key_a", "key_b").distinct())
    runs_a = groups.select(F.col("set_key").alias("key_a"), F.col("runs").alias("runs_a"))
    runs_b = groups.select(F.col("set_key").alias("key_b"), F.col("runs").alias("runs_b"))
    inter = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size(F.array_union("runs_a", "runs_b"))
    similar = (candidates.join(runs_a.hint("merge"), "key_a").join(runs_b.hint("merge"), "key_b")
               .select("key_a", "key_b", (inter / union).alias("similarity"))
               .where(F.col("similarity") >= threshold))
    same = F.lit(1.0).alias("similarity")
    members_a = groups.select(F.col("set_key").alias("key_a"), F.explode("ids").alias("id_x"))
    members_b = groups.select(F.col("set_key").alias("key_b"), F.explode("ids").alias("id_y"))
    across = (similar.join(members_a.hint("merge"), "key_a").join(members_b.hint("merge"), "key_b")
              .select("id_x", "id_y", "similarity"))
    within = (members_a.join(members_b.hint("merge"), F.col("key_a") == F.col("key_b"))
              .where(F.col("id_x") < F.col("id_y")).select("id_x", "id_y", same))
    pairs = across.unionByName(within)
    return pairs.select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b"),
                        "similarity")
