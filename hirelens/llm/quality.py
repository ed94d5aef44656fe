"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules drop texts that are very short or mostly repeat themselves.
Further rules reject a text when a share (of symbols, repeated lines or
stuttered words) exceeds a cutoff.  For every stratum, such as a language, each
step of a fixed ladder of cutoffs is tested on the labelled good documents: an
exact binomial test must rule out that the step rejects more than its part of
``max_loss`` of them, at an error level divided by the number of tests.  So with
probability ``1 - error`` no stratum loses more than ``max_loss`` of its good
documents.  Of the certified steps the one that tells bad from good best is
applied; a stratum with too few labels keeps all that the base rules pass.

Everything runs in built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.texts import or_empty, store

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stutters", "n_repeat_words"]

# Shares above which a rule rejects, each step milder than the one before.
LADDER = {
    "symbols": [0.01, 0.02, 0.04, 0.06, 0.08, 0.12, 0.16, 0.24, 0.32, 0.5],
    "stutters": [0.02, 0.04, 0.06, 0.08, 0.12, 0.16, 0.24, 0.32, 0.5, 0.7],
    "dup_lines": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
}
MAX_LOSS = 0.05
ERROR = 0.05
# Bad documents that must go for one good document lost.
GOOD_WEIGHT = 10.0


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts in ``COUNTS`` and ``base_failed`` to every row; a null text has no words.

    ``n_repeat_words`` counts words in runs of five that the text holds twice or
    more.  Runs are compared by 64-bit hash: sorted with their places, equal runs
    become neighbours, so a text costs n log n steps however often it repeats.
    """
    kept = [docs[c] for c in docs.columns if c not in (*COUNTS, "base_failed")]
    text, long = or_empty("text"), lambda c: c.cast("long")
    split = docs.select(*kept, F.array_remove(F.split(text, SPACES), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
                        .alias("_lines"),
                        long(F.octet_length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"))
    words, size = F.col("_words"), F.size("_words")
    runs = F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)])))
    counted = split.select(
        *split.columns[:len(kept)],
        long(size).alias("n_words"), long(F.char_length(F.array_join(words, ""))).alias("word_chars"),
        long(F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i + 1), F.lit(False)))))
        .alias("n_stutters"),
        "n_symbols", long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(F.size("_lines")).alias("n_lines"), runs.alias("_runs"))
    runs = F.col("_runs")
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    places = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n_words")))).cast("long") - 1
    placed = counted.withColumn("_places", places).withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform(runs, lambda run, i: run.bitwiseAND(F.bitwise_not("_places")).bitwiseOR(i.cast("long"))))))
    at = lambda entry: F.get(runs, entry.bitwiseAND(F.col("_places")).cast("int"))
    near = lambda i: at(F.get(F.col("_sorted"), i))
    repeated = placed.withColumn("_repeated", F.sort_array(F.transform(
        F.filter("_sorted", lambda entry, i: F.coalesce(at(entry) == near(i - 1), F.lit(False))
                 | F.coalesce(at(entry) == near(i + 1), F.lit(False))),
        lambda entry: entry.bitwiseAND(F.col("_places")))))
    starts = F.col("_repeated")
    covered = F.aggregate(
        F.transform(starts, lambda start, i: F.least(
            F.lit(WINDOW).cast("long"), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW).cast("long")))),
        F.lit(0).cast("long"), lambda total, part: total + part)
    done = repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return done.withColumn("base_failed", failed).drop("_runs", "_places", "_sorted", "_repeated")


def shares() -> dict[str, Column]:
    """What each rule compares with its cutoff."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"symbols": share("n_symbols", "word_chars"), "stutters": share("n_stutters", "n_words"),
            "dup_lines": share("n_dup_lines", "n_lines")}


def log_factorial(n: Column) -> Column:
    """The natural logarithm of ``n!`` by Stirling's series, exact to about 1e-10."""
    below = F.log(math.prod([n + i for i in range(2, 8)], start=n + 1))
    y = n + 8
    return ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y)
            - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5))) - below)


def binomial_tail(k: Column, n: Column, risk: float) -> Column:
    """The chance of ``k`` events or fewer in ``n`` trials of probability ``risk``; 1 where k/n >= risk.

    Sums downwards from ``k``; terms beyond 40 standard deviations are under
    the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    last = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
            + k * math.log(risk) + (n - k) * math.log1p(-risk))
    steps = F.least(k, F.ceil(40 * F.sqrt(n)) + 40).cast("long")
    zero, one = F.lit(0.0), F.lit(1.0)
    summed = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps), F.struct(one.alias("term"), zero.alias("total")),
        lambda sums, j: F.struct(
            (sums.term * (k - j) / (n - k + j + 1) * ((1 - risk) / risk)).alias("term"),
            (sums.total + sums.term).alias("total")),
        lambda sums: sums.total)
    return F.when(k >= risk * n, one).otherwise(F.least(one, F.exp(last) * summed))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str,
                      max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """One row per stratum that got cutoffs: ``_stratum`` and ``_cutoffs``, a map from rule to share."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("good")).where("good is not null")
    steps = [F.struct(F.lit(rule).alias("rule"),
                      sum((share > cutoff).cast("int") for cutoff in LADDER[rule]).alias("exceeded"))
             for rule, share in shares().items()]
    levels = measured.where("not base_failed").select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
        F.array(*steps).alias("levels"))
    counts = levels.join(known, "doc_id").select("_stratum", "good", F.inline("levels")).groupBy(
        "_stratum", "rule", "exceeded").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    counts = store(counts, "quality-counts")
    tests = counts.select("_stratum").distinct().count() * sum(map(len, LADDER.values()))
    group = Window.partitionBy("_stratum", "rule")
    stricter = group.orderBy(F.desc("exceeded")).rowsBetween(Window.unboundedPreceding, 0)
    rejected = counts.select(
        "_stratum", "rule", "exceeded", F.sum("good").over(stricter).alias("k"), F.sum("good").over(group).alias("n"),
        (F.sum("bad").over(stricter) / F.greatest(F.sum("bad").over(group), F.lit(1))).alias("caught"))
    gain = F.col("caught") - GOOD_WEIGHT * F.col("k") / F.col("n")
    ladder = F.create_map(*[x for rule, cutoffs in LADDER.items()
                            for x in (F.lit(rule), F.array(*map(F.lit, cutoffs)))])
    certified = rejected.where("exceeded > 0 and n > 0").where(
        binomial_tail(F.col("k"), F.col("n"), max_loss / len(LADDER)) <= error / max(1, tests)).where(gain > 0)
    best = certified.groupBy("_stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "exceeded")).alias("best"))
    return store(best.groupBy("_stratum").agg(F.map_from_entries(F.collect_list(F.struct(
        "rule", F.get(ladder[F.col("rule")], F.col("best.exceeded") - 1)))).alias("_cutoffs")), "quality-cutoffs")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the counts of ``measure``, ``base_failed`` and ``kept`` to every document.

    ``labels`` gives ``doc_id`` and ``quality``, 1 for good and 0 for bad; of
    several labels the best counts.  A null stratum is one of its own.  Rows may
    repeat; empty and null texts fail the base rules.  Columns of ``docs`` with
    the names of results are replaced, and those in ``drop`` left out.
    """
    measured = store(measure(docs).drop(*drop), "quality-measures")
    cutoffs = certified_cutoffs(measured, labels, stratum)
    # The stored cutoffs take one row per stratum; Spark broadcasts them by their size on disk.
    joined = measured.withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))).join(
        cutoffs, "_stratum", "left")
    exceeds = F.lit(False)
    for rule, share in shares().items():
        exceeds = exceeds | F.coalesce(share > F.col("_cutoffs")[rule], F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~exceeds).drop("_stratum", "_cutoffs")
