"""Verdicts of the quality rules against estimates computed directly."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from martlet.llm import quality_rules


def closest_half(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the half with the smallest determinant that many random starts lead to."""
    draw, best = np.random.default_rng(0), None
    for _ in range(60):
        some = x[draw.choice(len(x), 12, replace=False)]
        for _ in range(12):
            mean, cov = some.mean(0), np.cov(some.T, bias=True) * quality_rules.HALF_SCALE + np.eye(4) * quality_rules.NOISE
            distance = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
            some = x[np.argsort(distance)[: (len(x) + 1) // 2]]
        if best is None or np.linalg.det(cov) < best[0]:
            best = np.linalg.det(cov), mean, cov
    return best[1:]


def test_estimates_come_from_the_closest_half(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(900, 4)) * [1.0, 0.3, 0.6, 0.2] + [5, 1, 0, 0]
    x[:250] = draw.normal(size=(250, 4)) * 0.4 + [9, 4, 3, 2]  # over a quarter are strange
    rows = spark.createDataFrame([("g", *map(float, v)) for v in x], ["group", *quality_rules.FEATURES])
    found = quality_rules.robust_estimates(rows).first()
    mean, cov = closest_half(x)
    assert [found[f"mean_{f}"] for f in quality_rules.FEATURES] == pytest.approx(mean, abs=0.1)
    assert [found[f"c_{i}_{i}"] for i in range(4)] == pytest.approx(np.diag(cov), rel=0.25, abs=0.01)


def test_one_more_document_changes_no_verdict(spark):
    """Groups of any size are judged alike."""
    draw = random.Random(2)

    def text(strange: bool) -> str:
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(draw.randint(90, 130))]
        return " ".join(w + "#$%&" if strange else w for w in words)

    rows = [(i, text(i % 40 == 0), "en", "big" if i < 1000 else "small") for i in range(1202)]
    verdicts = []
    for n in (1199, 1200, 1201, 1202):
        judged = quality_rules.judge(spark.createDataFrame(rows[:n], "doc_id long, text string, lang string, source string"))
        verdicts.append({r.doc_id: r.kept for r in judged.collect()})
    assert verdicts[0] == {i: i % 40 != 0 for i in range(1199)}
    assert all(a.items() <= b.items() for a, b in pairwise(verdicts))
