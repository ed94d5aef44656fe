"""Fitted hire chances against the closed formula of isotonic regression."""

import random
from fractions import Fraction

import pytest

from hirelens.operators import isotonic, scores
from hirelens.plans import reports


def plain_fit(rows):
    """For each (score, n, hired): the greatest, over all starts, of the least mean up to any end."""
    rows = sorted(rows)
    mean = lambda i, j: Fraction(sum(r[2] for r in rows[i:j]), sum(r[1] for r in rows[i:j]))
    return {rows[k][0]: float(max(min(mean(i, j) for j in range(k + 1, len(rows) + 1)) for i in range(k + 1)))
            for k in range(len(rows))}


@pytest.mark.parametrize("ranges", [1, 7, 128])
def test_fit_equals_the_formula(spark, monkeypatch, ranges):
    monkeypatch.setattr(scores, "SCORE_RANGES", ranges)
    rng = random.Random(ranges)
    rows = [(i * 1.5 - 20, n, rng.randint(0, n) if i % 3 else int(n * i / 60)) for i in range(60) for n in [rng.randint(1, 9)]]
    fitted = isotonic.hire_probability(spark.createDataFrame(rows, "score double, n_pairs long, n_hired long")).collect()
    assert {r.score: r.probability for r in fitted} == pytest.approx(plain_fit(rows))
    assert sorted((r.score, r.n_pairs, r.n_hired) for r in fitted) == sorted(rows)


def test_laws_on_the_tables(spark, sf001):
    rows = sorted(reports.score_to_hire_probability(spark, sf001).collect())
    chances = [r.probability for r in rows]
    assert chances == sorted(chances) and 0 <= chances[0] and chances[-1] <= 1
    assert sum(r.n_pairs * r.probability for r in rows) == pytest.approx(sum(r.n_hired for r in rows))


def test_no_scores(spark):
    assert isotonic.hire_probability(spark.createDataFrame([], "score double, n_pairs long, n_hired long")).count() == 0
