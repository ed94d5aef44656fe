"""Made-up reply bodies that lenient JSON readers get wrong, and ranking quality by brute force."""

import math
import random

import pytest

from hirelens.functions.replies import parse_reply
from hirelens.operators.replies import render_score_report
from hirelens.operators.scores import score_hire_auc


@pytest.mark.parametrize("body,outcome,n", [
    ("{'results': []}", "malformed", 0), ('{"results":[{"id":"a"}]} trailing', "malformed", 0),
    ('{"results":["{\\"id\\":1}"]}', "malformed", 0), ('{"results":null,"results":[{"id":1}]}', "ok", 1),
    ('{"results":[{"score":NaN}]}', "ok", 1), ('{"results":false}', "malformed", 0), ('{"results":0}', "malformed", 0),
    ('{"results":{}}', "empty", 0), ('{"status":1}', "empty", 0), ('{"results":[{}, null]}', "malformed", 1), (None, "malformed", 0)])
def test_outcomes(body, outcome, n):
    parsed = parse_reply(body)
    assert (parsed["outcome"], parsed["n_results"], len(parsed["results"])) == (outcome, n, n)


def test_fields():
    item = parse_reply('{"results":[{"id":1.50,"score":1,"score":2,"confidence":"NaN","consistency":NaN,'
                       '"detailed_scoring":"x"}]}')["results"][0]
    assert (item["id"], item["score"], item["confidence"], item["detailed_scoring"]) == ("1.50", 2.0, None, '"x"')
    assert math.isnan(item["consistency"])


def test_ranking_quality_counts_every_couple(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 4), float(rng.randint(0, 400)), rng.choice(["hired", "reject", "offer", None])) for _ in range(900)]
    pairs = spark.createDataFrame(rows, "job_id long, top_score double, submission_type string")
    got = {r.job_id: (r.n_pos, r.n_neg, r.auc) for r in score_hire_auc(pairs).collect()}
    for job in (None, 1, 2, 3, 4):
        own = [r for r in rows if job in (None, r[0])]
        good, rest = ([s for _, s, t in own if (t == "hired") == hired] for hired in (True, False))
        wins = sum((g > r) + (g == r) / 2 for g in good for r in rest)
        assert got[job] == (len(good), len(rest), pytest.approx(wins / len(good) / len(rest)))


def test_reports_can_print_every_usable_reply(spark):
    # Made-up replies: a lone surrogate in a printed field, and one deep inside a malformed body.
    replies = spark.createDataFrame([(1, r'{"results":[{"id":"a\ud800b","score":1}]}'), (2, r'{"results":"\udfff"}')],
                                    "reply_id long, body string")
    blocks = {r.reply_id: r.block for r in render_score_report(replies).collect()}
    assert blocks[1].startswith("ID: a?b\nScore: 1\n")
    assert blocks[2].startswith(r'Response text: {"results":"\udfff"}')
