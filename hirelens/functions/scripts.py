"""The script that a text is written in, by the Unicode properties that regular expressions know."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Plain Latin letters come first: looking up a character's script takes much longer.
_NOT_COUNTED = r"[^a-zA-Z[\p{L}&&[^\p{script=Common}\p{script=Inherited}]]]+"
_LATIN = r"[a-zA-Z\p{script=Latin}]+"
_KANA = r"[\p{script=Hiragana}\p{script=Katakana}]"
_HAN_OR_KANA = r"[\p{script=Han}\p{script=Hiragana}\p{script=Katakana}]+"
# About in the order of how many people write in them.
_WIDESPREAD = ["Latin", "Cyrillic", "Arabic", "Devanagari", "Bengali", "Hangul", "Telugu", "Tamil", "Thai", "Gujarati", "Kannada",
               "Ethiopic", "Myanmar", "Malayalam", "Oriya", "Gurmukhi", "Sinhala", "Khmer", "Greek", "Hebrew", "Lao", "Armenian",
               "Georgian"]
# Counted together, or not at all.
_APART = {"Han", "Hiragana", "Katakana", "Common", "Inherited", "Unknown"}


def script_names(spark: SparkSession) -> list[str]:
    """The Unicode names of all scripts with letters of their own, the widespread ones first."""
    scripts = getattr(spark.sparkContext._jvm.java.lang, "Character$UnicodeScript").values()
    names = {str(script.name()).title() for script in scripts} - _APART
    return [name for name in _WIDESPREAD if name in names] + sorted(names.difference(_WIDESPREAD))


def main_script(text: Column, names: list[str]) -> Column:
    """The script with the most letters in ``text``; ``none`` without a letter, null for null.

    Ties go to the first name.  Han, Hiragana and Katakana count together, as 'Japanese'
    if there is any kana, else as 'Han'.  Scripts are taken out of the text one after
    another until too few letters are left to change the result.
    """
    patterns = {"Latin": _LATIN, "Han": _HAN_OR_KANA} | {name: rf"\p{{script={name}}}+" for name in names if name != "Latin"}
    scripts = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern")) for name, pattern in patterns.items()])
    # The least of these structs has the most letters and, among equals, the first name.
    counted = lambda n, name: F.struct((-n).alias("minus"), name.alias("name"))
    start = F.struct(F.regexp_replace(text, _NOT_COUNTED, "").alias("rest"), counted(F.lit(0), F.lit("none")).alias("main"))

    def take_out(state: Column, script: Column) -> Column:
        rest, main = state["rest"], state["main"]
        name = F.when((script["name"] == "Han") & rest.rlike(_KANA), "Japanese").otherwise(script["name"])

        def after(left: Column) -> Column:
            n = F.length(rest) - F.length(left)
            return F.struct(left.alias("rest"), F.when(n == 0, main).otherwise(F.least(main, counted(n, name))).alias("main"))

        settled = (rest == "") | (F.length(rest) < -main["minus"])
        # An array of one text, so that each script is searched for once.
        left = F.array(F.regexp_replace(rest, script["pattern"], F.lit("")))
        return F.when(settled, state).otherwise(F.transform(left, after)[0])

    return F.when(text.isNotNull(), F.aggregate(scripts, start, take_out, lambda state: state["main"]["name"]))
