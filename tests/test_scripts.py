"""The script of a text, against counting its letters one by one."""

import random
from collections import Counter

import regex
from pyspark.sql import functions as F

from hirelens.functions.scripts import main_script, script_names
from hirelens.operators.cvs import cv_text_language_mix
from hirelens.plans import reports

SCRIPTS = ["Latin", "Cyrillic", "Greek", "Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Old_Italic", "Thai"]


def counted(text):
    letters = Counter(next(s for s in SCRIPTS if regex.match(rf"\p{{Script={s}}}", c)) for c in text
                      if regex.match(r"(?V1)[\p{L}--[\p{Script=Common}\p{Script=Inherited}]]", c))
    kana = letters.pop("Hiragana", 0) + letters.pop("Katakana", 0)
    together = kana + letters.pop("Han", 0)
    letters["Japanese" if kana else "Han"] = together
    name, n = min(letters.items(), key=lambda item: (-item[1], item[0]))
    return name if n else "none"


def test_main_script(spark):
    rng = random.Random(3)
    letters = "aZéß" "жЯ" "λΩ" "漢字" "ひら" "カタ" "한글" "سل" "\U00010300\U00010301" "ไท" "1 .́ーµ\n"
    texts = ["", "12 - 34", "ab жя", "漢字", "漢字の", "漢 ab"] + ["".join(rng.choices(letters, k=rng.randint(1, 15))) for _ in range(1500)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = rows.select("text", main_script(F.col("text"), script_names(spark)).alias("script")).collect()
    assert {r.text: r.script for r in got} == {None: None, **{t: counted(t) for t in texts}}


def test_a_text_is_searched_once_for_its_letters_and_once_for_each_script(spark):
    scripts = spark.createDataFrame([("abc",)], "text string").select(
        main_script(F.col("text"), script_names(spark)).alias("script"))
    assert scripts._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2


def test_the_order_of_the_names_does_not_matter(spark):
    names = script_names(spark)
    assert names[0] == "Latin" and len(names) == len(set(names)) > 100
    rows = spark.createDataFrame([(t,) for t in ["ab жя λω", "漢字 λω", "漢の λω", "ไท ab", "ab ab жя", "12", "", None]], "text string")
    got = [rows.select(main_script(F.col("text"), given)).collect() for given in (names, names[::-1])]
    assert got[0] == got[1]
    assert [row[0] for row in got[0]] == ["Cyrillic", "Greek", "Greek", "Latin", "Latin", "none", "none", None]


def test_mix_counts_current_texts_of_every_log(spark):
    log = spark.createDataFrame([(1, "a", "abc", False), (2, "a", "жук", False), (3, "b", "abc", False), (4, "b", None, True),
                                 (5, "c", "", False)], "fetch_id long, url string, text string, failed boolean") \
        .withColumn("fetched_at", F.timestamp_seconds("fetch_id"))
    got = cv_text_language_mix([log, log.where("fetch_id = 1")], script_names(spark)).collect()
    assert {(r.script, r.n_texts, round(r.share, 3)) for r in got} == {("Cyrillic", 1, .333), ("Latin", 1, .333), ("none", 1, .333)}


def test_shares_add_up(spark, sf0001):
    assert abs(reports.cv_text_language_mix(spark, sf0001).agg(F.sum("share")).first()[0] - 1) < 1e-9
