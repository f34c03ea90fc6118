import re
from collections import Counter
from random import Random

from ledgerlake.llm import quality_rules
from ledgerlake.llm.quality_rules import judge_documents

ARTICLES = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_match_a_plain_computation(spark):
    texts = [None, "", " \n\t ", "one", "a b c d", "a b c d e", "a a a a a a", "a b c d e a b c d e f",
             "x\ny\nx\n\n \n x\n", "naïve 𝔘nicode words # * $", "\x0bvertical\x0cfeed\rcar", "a b " * 3000,
             " ".join(f"w{i}" for i in range(4000)) + " w1 w2 w3 w4 w5"]
    rows = [(i, t, None if i % 3 else "en", i) for i, t in enumerate(texts)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[1:7]) == brute_force(texts[r.doc_id]), repr(texts[r.doc_id])[:80]


def test_texts_unlike_their_language_go(spark):
    rng = Random(3)
    letters = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9)))
    prose = lambda: " ".join(f"{rng.choice(ARTICLES)} {letters()} {letters()}." for _ in range(60))
    rows = [(i, prose(), "en") for i in range(40)]
    noise = " ".join(f"$%{i}&*#|<>" for i in range(100))
    shouting = prose().upper()
    rows += [(100, noise, "en"), (101, noise[5:], None), (102, shouting, "en")]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(40))


def test_heaps_of_words_go(spark):
    """Made-up prose of two languages with common words of their own, and texts of rare words only."""
    rng = Random(5)
    letters = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9)))
    articles = {"en": ARTICLES, "xx": ["ka", "lo", "mi", "nu", "pe"]}
    prose = lambda lang: " ".join(f"{rng.choice(articles[lang])} {letters()} {letters()}" for _ in range(80))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "xx"] * 40)]
    rows += [(100, " ".join(letters() for _ in range(240)), "en"), (101, " ".join(letters() for _ in range(240)), "xx"), (102, prose("en"), "xx")]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(80))
    assert all(r.character_distance < quality_rules.MAX_CHARACTER_DISTANCE for r in judged)


def test_distance_bounds(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(*[quality_rules.jensen_shannon_distance(F.array(*map(F.lit, a)), F.array(*map(F.lit, b)))
                                  for a, b in (([1, 3], [2, 6]), ([1, 0], [0, 5]), ([0, 0], [1, 1]))]).first()
    assert row[0] == 0 and abs(row[1] - 1) < 1e-12 and row[2] is None


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
