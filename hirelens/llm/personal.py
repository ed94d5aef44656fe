"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Each kind has a pattern, a test that a match must pass, and a score.  Words that
name the kind shortly before a match raise its score.  Patterns never step back
over a run of characters, so long unbroken texts cost no more than others.

Everything runs in built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import or_empty

# Characters before a match in which context words count.
CONTEXT = 40
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.6
# Sums of this many lengths are formed at a time.
BLOCK = 64


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def has_digits(match: Column, least: int, most: int) -> Column:
    return F.char_length(digits(match)).between(least, most)


def passes_luhn(match: Column) -> Column:
    """From the right, every second digit counts twice, with its digits added; the sum ends in 0."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)
    total = F.aggregate(F.transform(F.split(F.reverse(digits(match)), ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """With the first four characters moved to the end and letters as 10 to 35, the number leaves 1."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(plain.substr(F.lit(5), F.lit(64)), plain.substr(F.lit(1), F.lit(4))), "")

    def add(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) - 55
        return F.when(letter < 10, rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + letter) % 97
    return F.aggregate(moved, F.lit(0), add) == 1


PART_OF_IP = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``sign`` is a character that every match holds, if there is one."""

    name: str
    pattern: str
    test: Callable[[Column], Column] | None
    score: float
    context: str
    sign: str = ""
    base: bool = False


MAIL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"(?:(?<![{MAIL}])|\G)[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None,
         0.9, "mail|contact|write", "@", base=True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{PART_OF_IP}(?:\.{PART_OF_IP}){{3}}$"), 0.6, "address|host|server|client", ".", base=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: has_digits(m, 14, 19) & passes_luhn(m),
         0.8, "card|credit|visa|pay", base=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: has_digits(m, 10, 15),
         0.7, "phone|tel|call|mobile|fax", "+", base=True),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", passes_mod_97,
         0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.4, "ssn|social|security"),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", None,
         0.4, "phone|tel|call|mobile|fax"),
)


def sums_before(lengths: Column) -> Column:
    """For every entry the sum of all earlier ones, formed from sums of whole blocks."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    whole = lambda i: F.floor(i / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), whole(F.size(lengths))),
                         lambda b: total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
    return F.transform(F.array(blocks), lambda sums: F.transform(
        lengths, lambda _, i: total(F.slice(sums, F.lit(1), whole(i)))
        + total(F.slice(lengths, whole(i) * BLOCK + 1, i % BLOCK))))[0]


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and ``found``, the personal data in each whole text.

    ``found`` holds ``start`` and ``end`` in characters, end exclusive, the
    place of the kind in ``KINDS``, its ``kind`` and ``score``, by start and then
    kind.  Matches of one kind never overlap.  A null text has none; rows may
    repeat, and other columns are ignored.
    """
    names = [c for c in keep if c != "found"]
    texts = docs.select(*names, or_empty("text").alias("_text"))
    text = F.col("_text")

    def matches(kind: Kind) -> Column:
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        return F.when(F.contains(text, F.lit(kind.sign)), found) if kind.sign else found

    matched = texts.select(*names, "_text", *[matches(k).alias(f"_{k.name}") for k in KINDS])
    between = matched.select(*names, *[f"_{k.name}" for k in KINDS], *[
        F.when(F.size(f"_{k.name}") > 0, F.split(text, k.pattern)).alias(f"_{k.name}_gaps") for k in KINDS])
    placed = between.select(*names, *[c for k in KINDS for c in (f"_{k.name}", f"_{k.name}_gaps")], *[
        F.when(F.size(f"_{k.name}") > 0, sums_before(F.zip_with(
            f"_{k.name}", F.slice(f"_{k.name}_gaps", F.lit(1), F.size(f"_{k.name}")),
            lambda m, gap: F.char_length(m) + F.char_length(gap)))).alias(f"_{k.name}_sums") for k in KINDS])

    def spans(order: int, kind: Kind) -> Column:
        gap = lambda i: F.get(F.col(f"_{kind.name}_gaps"), i)

        def span(match: Column, i: Column) -> Column:
            start = F.get(F.col(f"_{kind.name}_sums"), i) + F.char_length(gap(i))
            named = F.lower(F.right(gap(i), F.lit(CONTEXT))).rlike(kind.context)
            passed = kind.test(match) if kind.test else F.lit(True)
            return F.when(passed, F.struct(
                start.alias("start"), F.lit(order).alias("order"), (start + F.char_length(match)).alias("end"),
                F.lit(kind.name).alias("kind"),
                (F.lit(kind.score) + F.when(named, CONTEXT_SCORE).otherwise(0.0)).alias("score")))
        return F.coalesce(F.filter(F.transform(f"_{kind.name}", span),
                                   lambda s: s.isNotNull() & (s.score >= LEAST_SCORE)), F.array())

    return placed.select(*names, F.sort_array(F.concat(*[spans(i, k) for i, k in enumerate(KINDS)])).alias("found"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
