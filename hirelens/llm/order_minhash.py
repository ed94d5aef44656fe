"""Order MinHash fingerprints: likeness of texts that falls with their edit distance.

A text's k-mers are runs of ``GRAM`` words.  Longer runs without white space, as
in Chinese or Thai, are read as overlapping pieces of four characters, so that an
insertion changes only the pieces around it.  The
occurrences of a k-mer are numbered, so repeats count.  Each of ``SIGNATURES``
hash functions picks the two smallest numbered k-mers, which stay in the order
that they have in the text, and the pair is hashed.  Two texts share a hash if
they hold the same k-mers in the same order there.

The hash functions see one hash from different starting points: the smallest
k-mer is the first one at or after the point, going round.  One sorted array
thus serves all of them, and a text costs n log n steps.

Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import or_empty, store
from hirelens.operators.ordering import with_order_seq

_SIGN = r"[^\x20\x09-\x0D]"
_WORD = rf"(?<!{_SIGN}){_SIGN}{{1,16}}+(?!{_SIGN})"
# A word of up to 16 characters, or the piece that begins at each character of a longer run.
WORD_PART = rf"(?=({_WORD}|{_SIGN}{{1,4}}))(?:{_WORD}|{_SIGN})"
GRAM = 2
SIGNATURE_BITS = 5
SIGNATURES = 1 << SIGNATURE_BITS
# Hexadecimal digits of one signature.
DIGITS = 4
# Low bits of a sorted entry hold the k-mer's place in the text.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1


def _placed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("long"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the column ``text`` as ``name``, a string of hexadecimal digits.

    Texts of fewer than ``GRAM`` words are one k-mer; all texts without words are alike.
    """
    columns = [c for c in df.columns if c != name]
    parts = F.col("_parts")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(parts) - GRAM, F.lit(0))),
        lambda i: _placed(F.xxhash64(*[F.get(parts, i + j) for j in range(GRAM)]), i))
    split = df.select(*columns, F.regexp_extract_all(text, F.lit(WORD_PART), F.lit(1)).alias("_parts"))
    entries, size = F.col("_entries"), F.size("_entries")
    sorted_grams = split.select(*columns, F.sort_array(grams).alias("_entries"))

    def starts(shift: int) -> Column:
        """Where the sorted entries' bits above ``shift`` change."""
        high = lambda i: F.shiftright(F.get(entries, i), shift)
        return F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (high(i) != high(i - 1)))

    runs = F.col("_starts")
    numbered = F.flatten(F.transform(runs, lambda start, i: F.transform(
        F.sequence(start, F.coalesce(F.get(runs, i + 1), size) - 1),
        lambda at: _placed(F.xxhash64(F.shiftright(F.get(entries, at), PLACE_BITS), at - start),
                           F.get(entries, at).bitwiseAND(F.lit(PLACES))))))
    ranked = sorted_grams.select(*columns, "_entries", starts(PLACE_BITS).alias("_starts")).select(
        *columns, F.sort_array(numbered).alias("_entries"))
    parted = ranked.select(*columns, "_entries", starts(64 - SIGNATURE_BITS).alias("_starts"))

    def signature(point: Column) -> Column:
        """The hash of the two entries that follow a starting point, in the text's order."""
        first = F.coalesce(F.get(F.filter(runs, lambda i: F.shiftright(
            F.get(entries, i), 64 - SIGNATURE_BITS) >= point), F.lit(0)), F.lit(0))
        pair = F.array(F.get(entries, first), F.get(entries, (first + 1) % size))
        in_order = F.array_sort(pair, lambda a, b: (a.bitwiseAND(F.lit(PLACES))
                                                    - b.bitwiseAND(F.lit(PLACES))).cast("int"))
        hashed = F.transform(F.array(in_order), lambda two: F.xxhash64(
            *[F.shiftright(F.get(two, i), PLACE_BITS) for i in (0, 1)]))[0]
        return F.right(F.hex(hashed), F.lit(DIGITS))

    points = F.sequence(F.lit(-SIGNATURES // 2), F.lit(SIGNATURES // 2 - 1))
    padded = lambda digits: F.lpad(digits, DIGITS, "0")
    return parted.select(*columns, F.lower(F.array_join(
        F.transform(points, lambda point: padded(signature(point))), "")).alias(name))


def likeness(left: str, right: str) -> Column:
    """The share of equal signatures in two fingerprints."""
    part = lambda name, i: F.substring(F.col(name), i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SIGNATURES - 1)), lambda i: part(left, i) == part(right, i))
    return F.size(same) / F.lit(float(SIGNATURES))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and again after its last third is overwritten from the next text.

    The next text is that of the next smaller id, and of the largest after the
    smallest.  The last third of a text, rounded down, makes way for as many
    characters of the next text's beginning, or all of it.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.

    A null text is empty.  Of several texts with one id the smallest counts as
    next; a text without an id has no next one, so its last third is cut and
    ``near_next`` is 0.
    """
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    sizes = texts.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.char_length("text")).alias("size"))
    ranked = store(with_order_seq(sizes, [F.desc("doc_id")]), "text-order")
    last = ranked.count()
    before = ranked.select(F.when(F.col("seq") == last, 1).otherwise(F.col("seq") + 1).alias("seq"),
                           F.col("doc_id").alias("before"), F.floor(F.col("size") / 3).cast("int").alias("room"))
    follows = ranked.select("doc_id", "seq").join(before, "seq").drop("seq")
    # Both joins below read the same texts by id, so Spark shuffles them once.
    known = texts.where("doc_id is not null")
    heads = known.join(follows, "doc_id").groupBy(F.col("before").alias("doc_id")).agg(
        F.min(F.col("text").substr(F.lit(1), F.col("room"))).alias("head"))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    headed = known.join(heads, "doc_id", "left").unionByName(
        texts.where("doc_id is null").withColumn("head", F.lit(None).cast("string")))
    edited = headed.select(
        "doc_id", "text", size.cast("long").alias("n_chars"), F.concat(
            F.col("text").substr(F.lit(1), size - third),
            F.coalesce(F.col("head"), F.lit("")).substr(F.lit(1), third)).alias("edited"))
    marked = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    marked = store(marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                                 "fingerprint", "edited_fingerprint"), "order-minhash")
    following = marked.join(follows, "doc_id").groupBy(F.col("before").alias("doc_id")).agg(
        F.min("fingerprint").alias("next"))
    return marked.join(following, "doc_id", "left").select(
        *marked.columns, likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        F.coalesce(likeness("fingerprint", "next"), F.lit(0.0)).alias("near_next"))
