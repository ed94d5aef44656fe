"""Personal data against plain regular expressions; all of it is made up for the test."""

import re

from small_tables import documents, made_up_texts, no_documents

from hirelens.llm.personal import find_personal_data

TEXTS = [
    "write to a.b@mail.example.org, or x@y and a@b.c_d@e.fg.", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 007.08.9.255",
    "card 4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 12345678901234567890123", "é\U0001f600 +49 (30) 1234-5678 . +1 +12 3",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789 but 123-45-6789",
    "+1 555 123 4567 a@b.cd " * 150, "@" * 300 + "a" * 3000 + "1." * 2000 + "+" * 300, "call 555-123-4567",
]


def luhn(value):
    total = 0
    for i, d in enumerate(reversed(value)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    """The base kinds, as leftmost matches that do not overlap."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    spans = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, test)) in enumerate(rules.items())
             for m in re.finditer(pattern, text or "") if test(m[0])]
    return sorted(spans)


def test_base_kinds_equal_plain_expressions(spark):
    texts = TEXTS + made_up_texts(10)
    rows = {r.doc_id: r.found for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.order, s.end, s.kind) for s in rows[i] if s.order < 4] == plain_spans(text), text


def test_checksums_and_context_decide_on_other_kinds(spark):
    rows = {r.doc_id: r.found for r in find_personal_data(documents(spark, TEXTS)).collect()}
    more = {i: [TEXTS[i][s.start:s.end] for s in rows[i] if s.order > 3] for i in (4, 5, 8)}
    assert more == {4: ["GB82 WEST 1234 5698 7654 32"], 5: ["123-45-6789"], 8: ["555-123-4567"]}


def test_empty_table(spark):
    assert find_personal_data(no_documents(spark)).count() == 0
