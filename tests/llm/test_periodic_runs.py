"""Texts here are made up for the tests."""

from random import Random

import numpy as np

from ledgerlake.llm.periodic_runs import MIN_WORDS, collapse_runs, find_runs


def all_runs(words):
    """Every run by trying all periods, the smallest first."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(MIN_WORDS, 2 * q) and not any(a <= i and j + q <= b for a, b, _ in found):
                found.append((i, j + q, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng, size, vocabulary):
    words = [str(rng.randrange(vocabulary)) for _ in range(size)]
    for _ in range(rng.randrange(4)):
        a, p = rng.randrange(size), rng.randint(1, max(1, size // 3))
        b = rng.randint(a, size)
        words[a:b] = [words[a + (i - a) % p] for i in range(a, b)] if a + p <= size else words[a:b]
    return words


def test_runs_match_all_periods():
    rng = Random(5)
    for size, vocabulary in [(n, v) for n in (1, 11, 12, 13, 40, 150, 400) for v in (1, 2, 3, 30, 2000) for _ in range(6)]:
        texts = [made_up(rng, size, vocabulary) for _ in range(3)]
        flat = np.array([int(w) for t in texts for w in t])
        got = find_runs(flat, np.repeat(np.arange(3), size))
        want = [(a + k * size, b + k * size, q) for k, t in enumerate(texts) for a, b, q in all_runs(t)]
        assert [tuple(r) for r in got.tolist()] == want, texts


def test_texts_of_all_sorts(spark):
    rng = Random(8)
    texts = [None, "", " \n ", "one", "la " * 12, "La la " * 6, "a\tb\n" * 6 + "é", "x " * 11]
    texts += [rng.choice([" ", "\n", "  "]).join(made_up(rng, n, 300)) for n in (50, 500, 700, 20_000) for _ in range(3)]
    texts += ["ab " * 50_000, texts[-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(r.start, r.start + r.length, r.period) for r in got[i].runs]
        if len(words) < 1000:
            assert runs == all_runs(words)
        dropped = {k for a, b, q in runs for k in range(a + q, b)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in got[len(texts) - 2].runs] == [(0, 50_000, 1)]
    assert collapse_runs(docs.limit(0)).count() == 0
