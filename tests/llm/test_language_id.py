from random import Random

import numpy as np

from ledgerlake.llm.language_id import best_languages, identify_languages, learn_languages

ENGLISH = "the quick brown fox jumps over this lazy dog while they were thinking about what would happen with weather".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund während sie nachdachten was wohl mit dem wetter geschehe".split()
RUSSIAN = "быстрая лиса прыгает через ленивую собаку пока они думали что будет с погодой".split()


def some(words, n, rng):
    return " ".join(rng.choice(words) for _ in range(n))


def model(spark):
    rng = Random(2)
    rows = [(some(w, 30, rng), lang) for _ in range(60) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]
    return learn_languages(spark.createDataFrame(rows + [(None, "en"), ("text", None)], "text string, lang string"))


def test_held_out_texts_mixed_texts_and_odd_ones(spark):
    rng = Random(9)
    texts = [some(w, 12, rng) for w in (ENGLISH, GERMAN, RUSSIAN) for _ in range(20)]
    mixed = some(ENGLISH, 20, rng) + ". " + some(GERMAN, 9, rng) + ". " + some(RUSSIAN, 5, rng)
    odd = [None, "", "12 34 — …", "漢字", "A", mixed, "the weather " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in identify_languages(docs, model(spark)).collect()}
    assert len(got) == len(texts + odd)
    assert sum(got[i].lang_pred == ("en", "de", "ru")[i // 20] for i in range(60)) >= 59
    assert [got[60 + i].lang_pred for i in range(3)] == ["und"] * 3 and got[60].score == 0
    assert got[63].lang_pred in ("en", "de", "ru") and got[66].lang_pred == "en"
    assert [s.lang for s in got[65].spans] == ["en", "de", "ru"] and 0 < got[65].score < 1
    assert mixed[got[65].spans[2].start:got[65].spans[2].end] in mixed.split(". ")[2]


def test_best_path_against_every_path():
    from itertools import product
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 2, (11, 3)).astype(np.float32)
    firsts = np.array([0, 0, 6, 7, 7, 11])
    got = best_languages(scores, firsts, 1.5)
    for a, b in zip(firsts, firsts[1:]):
        value = lambda path: sum(scores[a + k][s] for k, s in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))
        assert b == a or abs(value(tuple(got[a:b])) - max(map(value, product(range(3), repeat=b - a)))) < 1e-4


def test_nothing_learned(spark):
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert identify_languages(docs, none).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), none).count() == 0
