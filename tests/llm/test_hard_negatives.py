"""Vectors and labels here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives
from ledgerlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, part int, score string"


def brute_force(rows, k=5):
    fit = lambda r: r[0] is not None and r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in filter(fit, rows)]
    found = []
    for a, label, x in rows:
        if a % 10 == 0:
            scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a and len(x) == len(y))
            for s, i, _ in [r for r in scored if r[2] == label][:k]:
                fits = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:k]
                found += [(a, i, rank, j, -s, -t) for rank, (t, j, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("rows_per_task, bucket_rows, width, noise", [(8192, 1024, 12, 1.0), (70, 16, 3, 0.1), (100, 8, 12, 0.05)])
def test_negatives_match_all_pairs(spark, monkeypatch, rows_per_task, bucket_rows, width, noise):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", rows_per_task // 5)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(5, width))
    rows = [(i, int(rng.integers(4)), [float(x) for x in (centres[i % 5] + noise * rng.normal(size=width)) * rng.uniform(0.01, 2)]) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[10][2]) for i in range(40)]
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, []), (2030, 1, [0.0] * width), (2040, 1, [None] * width), (2050, 1, [float("nan")] * width),
             (2060, 1, [1.0]), (2061, 1, [1.0]), (2062, 2, [0.9]), (None, 1, rows[0][2])]
    got = mine_hard_negatives(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_ranges_spare_exact_scores():
    rng = np.random.default_rng(1)
    vectors = (1000 * (np.eye(4)[rng.integers(4, size=200)] + 0.1 * rng.normal(size=(200, 4)))).astype(np.int64)
    lengths = np.sqrt((vectors**2).sum(1))
    bucket = hard_negatives.Bucket(np.arange(200), vectors, lengths)
    wanted = 0.9 * lengths[:20] * lengths.max()
    candidates = {int(a): set(rows) for group, rows in bucket.candidates(vectors[:20], lengths[:20], wanted) for a in group}
    for a in range(20):
        reached = set(np.flatnonzero(vectors @ vectors[a] >= wanted[a]))
        assert reached <= candidates.get(a, set()) and len(candidates.get(a, set())) < 100


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
