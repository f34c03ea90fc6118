import re
from random import Random

from ledgerlake.llm import near_duplicates
from ledgerlake.llm.near_duplicates import group_near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark):
    rng = Random(6)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]
    texts = []
    for size in (1, 3, 5, 12, 60, 200):
        for _ in range(4):
            base = words(size)
            for _ in range(rng.randint(1, 9)):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 60)):
                    copy[rng.randrange(size)] = "new" + str(rng.randrange(99))
                texts.append(rng.choice([" ", "\n"]).join(copy) if rng.random() < 0.8 else " ".join(copy).upper())
    texts += [None, None, "", " \n", " ".join(words(20_000)), texts[5]]
    rng.shuffle(texts)
    rows = [(i * 3 - 50, t, i) for i, t in enumerate(texts)]
    sets = {d: shingle_set(t) for d, t, _ in rows}
    group = {d: d for d in sets}
    for _ in sets:
        before = dict(group)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), group[d]) for d, s in sets.items()}
    assert len(got) == len(rows)


def test_no_documents(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_texts_at_the_threshold_are_linked(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(3000) for n in (7, 8)]  # three shingles, and one more
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_a_large_group_of_half_similar_texts(spark, monkeypatch):
    """Many variants of one text share bands; only those that are close enough are linked."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 40)
    rng = Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(300):
        words = list(base)
        for k in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4, 6, 9])):
            words[k] = f"v{i}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join(f"long{i}" for i in range(n)) for n in (2500, 2600, 3000, 4000)]
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b in range(a):
                if group[a] != group[b] and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == group and len(set(group)) > 20
