"""Secrets against plain expressions, and formats by held-out accuracy; all secrets are made up."""

import random
import re

from small_tables import documents, made_up_texts, no_documents

from hirelens.llm import credentials
from hirelens.llm.credentials import FormatScorer, find_secrets, redact

rng = random.Random(5)
HEX, LETTERS = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
make = lambda signs, n: "".join(rng.choices(signs, k=n))
TEXTS = ["API_KEY='abcdefghijkl' Token:short secret = \"x.y/z+A=B-c_d9\"", "AKIA" + "A1" * 8 + " AKIAXY " + "0f" * 9 + "g",
         "é\U0001f600 password=password=abcdefghijklmno", "apikey:" + "a" * 11 + " apikey:" + "a" * 12]


def plain_spans(text):
    text = text or ""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    names = "assign", "access", "hex"
    return [(s, e, names[k]) for s, k, e in sorted(found)]


def test_patterns_equal_plain_expressions(spark):
    texts = TEXTS + made_up_texts(20)
    rows = {r.doc_id: r.found for r in find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in rows[i] if s.kind != "format"] == plain_spans(text), text


def test_learned_formats_tell_held_out_secrets_from_words():
    secret = lambda: f"{make(LETTERS, 3)}_{make(LETTERS.upper() + '0123456789', 20)}"
    word = lambda: make(LETTERS, rng.randint(12, 18))
    scorer = FormatScorer([secret() for _ in range(300)], [word() for _ in range(300)])
    assert sum(scorer.score(secret()) > scorer.cutoff for _ in range(200)) >= 190
    assert sum(scorer.score(word()) > scorer.cutoff for _ in range(200)) <= 4


def test_unmarked_secrets_are_found_by_their_format_and_cut(spark):
    secret = lambda: f"{make(LETTERS, 3)}_{make(LETTERS.upper() + '0123456789', 20)}"
    texts = [f"{make(LETTERS, 14)} token={secret()} {make(LETTERS, 15)}" for _ in range(200)]
    loose = secret()
    found = find_secrets(documents(spark, texts + [f"see {loose} there"]), keep=("doc_id", "text"))
    rows = {r.doc_id: r for r in found.withColumn("cut", redact("text")).collect()}
    assert [s.kind for s in rows[200].found] == ["format"]
    assert rows[200].cut == "see [secret] there"
    assert all("token=" not in rows[i].cut and rows[i].cut.count("[secret]") == 1 for i in range(200))


def test_secrets_that_patterns_find_in_part_are_cut_whole(spark):
    secret = lambda: f"{make(LETTERS, 3)}_{make(LETTERS.upper() + '0123456789', 20)}"
    texts = [f"{make(LETTERS, 14)} token={secret()} {make(LETTERS, 15)}" for _ in range(200)]
    loose = f"{secret()}{make(HEX, 16)}{make(LETTERS.upper(), 6)}"
    found = find_secrets(documents(spark, texts + [f"see {loose} there"]), keep=("doc_id", "text"))
    row = found.withColumn("cut", redact("text")).where("doc_id = 200").first()
    assert [s.kind for s in row.found] == ["format", "hex"]
    assert row.cut == "see [secret] there"


def test_samples_keep_their_mix_in_large_tables(spark, monkeypatch):
    monkeypatch.setattr(credentials, "FormatScorer", lambda secrets, ordinary: (secrets, ordinary))
    for size in (300, 3000):
        texts = [" ".join([make("0123456789", 14), *(make(LETTERS, 14) for _ in range(9)),
                           f"token: {make('AZ', 1)}{make(LETTERS, 15)} token: {make('xyz', 16)}"]) for _ in range(size)]
        secrets, ordinary = credentials.learn_formats(documents(spark, texts))
        assert 0.85 < sum(value[0] in LETTERS for value in ordinary) / len(ordinary) < 0.95
        assert 0.35 < sum(value[0] in LETTERS for value in secrets) / len(secrets) < 0.65


def test_empty_table(spark):
    assert find_secrets(no_documents(spark)).count() == 0
