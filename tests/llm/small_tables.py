"""Small document tables for the corpus tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, kept string"

# Made-up texts: empty, blank, unusual white space, control characters, other scripts, one long run.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a\x0bb\x0cc\rd", "x\x1cy\x85z w", "été Åﬁ",
             "你好世界 \U0001f600\U0001f600", "don't DON'T <|endoftext|> <|startoftext|>x",
             "a" * 5000, "İstanbul İ ß ẞ", "12345 6.7 ,,,... !!", "\x00nul\x00 x"]


def made_up_texts(count: int, seed: int = 7) -> list[str | None]:
    """Texts of a small vocabulary, with exact copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    write = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = write(90), []
    for i in range(count):
        words = write(rng.choice([3, 9, 40, 120, 300]))
        if i % 5 == 1 and texts:
            words = rng.choice(texts).split(" ")
            if i % 2:
                words = words[:-1] + ["changed"]
        if i % 4 == 2:
            cut = rng.randint(0, len(words))
            start = rng.randint(0, 30)
            words = words[:cut] + passage[start:start + rng.randint(45, 60)] + words[cut:]
        texts.append(" ".join(words))
    return texts + ODD_TEXTS


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table with null columns and extra columns whose names clash with results."""
    return spark.createDataFrame(
        [(i, text, None if i % 7 == 0 else "en", "made up", None, "clash", "clash")
         for i, text in enumerate(texts)], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
