"""Row numbering and exact quartiles on skewed input, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import statistics
from ledgerlake.operators.ordering import number_within_groups
from ledgerlake.operators.statistics import describe_exact


def _skewed_rows(n=4000, seed=3):
    rnd = random.Random(seed)
    # made-up keys: group "hot" holds about 70% of the rows, value 7 repeats very often
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        v = 7 if rnd.random() < 0.4 else rnd.randint(-1000, 1000)
        rows.append((g, i, v))
    return rows


def test_numbering_is_exact_and_spreads_a_hot_group(spark, out_dir):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(6)
    out = number_within_groups(df, ["g"], ["i"], "pos", f"{out_dir}/scratch", num_partitions=8)
    got = {(r.g, r.i): r.pos for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, i in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, i)] = pos
    assert got == want
    staged = spark.read.parquet(f"{out_dir}/scratch")
    assert staged.where(F.col("g") == "hot").select("_part").distinct().count() > 1


def test_unordered_numbering_is_a_permutation(spark, out_dir):
    rows = _skewed_rows(seed=5)
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(5)
    out = number_within_groups(df, ["g"], [], "pos", f"{out_dir}/scratch2")
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r.g, []).append(r.pos)
    for g, positions in by_group.items():
        assert sorted(positions) == list(range(len(positions))), g


@pytest.mark.parametrize("seed, accuracy", [(1, 100_000), (2, 50), (3, 20)])
def test_exact_quartiles_match_linear_interpolation(spark, monkeypatch, accuracy, seed):
    monkeypatch.setattr(statistics, "SKETCH_ACCURACY", accuracy)
    rows = _skewed_rows(n=3001, seed=seed)
    df = spark.createDataFrame([(float(v) if i % 17 else None, float(i)) for _, i, v in rows], "v double, w double")
    got = {r.column_name: r for r in describe_exact(df, ["v", "w"]).collect()}
    for name, idx in (("v", 0), ("w", 1)):
        vals = np.array([x[idx] for x in ((float(v) if i % 17 else None, float(i)) for _, i, v in rows)
                         if x[idx] is not None])
        r = got[name]
        assert r["count"] == len(vals)
        assert r.p25 == pytest.approx(np.percentile(vals, 25)) and r.p50 == pytest.approx(np.percentile(vals, 50))
        assert r.p75 == pytest.approx(np.percentile(vals, 75))
        assert r.std == pytest.approx(np.std(vals, ddof=1)) and r["min"] == vals.min() and r["max"] == vals.max()


def test_summary_of_empty_and_single_value_columns(spark):
    df = spark.createDataFrame([(None, 5.0)], "a double, b double")
    got = {r.column_name: r for r in describe_exact(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 0 and got["a"].mean is None and got["a"].p50 is None
    assert got["b"]["count"] == 1 and got["b"].std is None and got["b"].p25 == 5.0 and got["b"].p75 == 5.0
