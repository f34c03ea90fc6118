"""Vectors here are made up for the tests."""

import numpy as np
import pytest

from ledgerlake.llm import vector_duplicates
from ledgerlake.llm.vector_duplicates import link_near_vectors

SCHEMA = "vec_id long, label int, vector array<float>, node int, block string"


def all_pairs(rows, least=0.93):
    """n_links and component of every row by comparing all pairs."""
    fit = lambda r: r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2]) and any(r[2])
    links = {r[0]: set() for r in rows}
    good = [(r[0], r[1], np.float32(r[2]).astype(float)) for r in rows if fit(r)]
    for i, (a, la, x) in enumerate(good):
        for b, lb, y in good[:i]:
            if la == lb and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links[a].add(b), links[b].add(a)
    group = {}
    for start in sorted(links):
        todo = [start] if start not in group else []
        while todo:
            a = todo.pop()
            if a not in group:
                group[a] = start
                todo += links[a]
    return {a: (len(links[a]), group[a]) for a in links}


def made_up(rng, groups, width=16):
    rows = []
    for size, label, noise in groups:
        centre = rng.normal(size=width)
        rows += [(label, (centre + noise * rng.normal(size=width)) * rng.uniform(0.5, 2)) for _ in range(size)]
    order = rng.permutation(len(rows))
    return [(int(i) * 3 - 20, rows[k][0], [float(x) for x in np.float32(rows[k][1])]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [40, 1024])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    rows = made_up(rng, [(120, 1, 0.05), (60, 1, 0.35), (60, 2, 0.4), *[(1, i % 3, 0) for i in range(200)]])
    rows += [(10_000 + i, 1, rows[0][2]) for i in range(30)]
    rows += [(20_000, None, rows[0][2]), (20_001, 1, None), (20_002, 1, []), (20_003, 1, [0.0] * 16), (20_004, 1, [None] + rows[0][2][1:]),
             (20_005, 1, [float("nan")] * 16), (20_006, 1, [float("inf")] * 16), (20_007, 1, rows[0][2][:5]), (20_008, 1, rows[0][2][:5]),
             (20_009, 1, rows[0][2] + [1.0])]
    want = all_pairs(rows)
    got = link_near_vectors(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_no_vectors(spark):
    assert link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(r.vec_id, r.n_links, r.component_id) for r in link_near_vectors(spark.createDataFrame([(4, 1, None, 0, "")], SCHEMA)).collect()]
    assert odd == [(4, 0, 4)]
