import re

from ledgerlake.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = "One two, three four FIVE six seven eight nine ten eleven twelve?"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == w[k:k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


ITEMS = [(1, LONG), (2, "red Green"), (3, "été à la mer"), (4, None), (5, " .. "), (6, "a a a"), (10, "RED green"), (1, LONG)]
TEXTS = [None, "", "...", "x " + LONG + " y", "one TWO three-four five\nsix seven (eight) nine ten. Not eleven", "two three four",
         "a red, green a red", "ÉTÉ à la mer", "été à la MER été à la mer", "a a a a b a a", "red greenish", "red", "green",
         "w " * 50_000 + LONG.lower(), "red green " * 500]


def test_hits_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for automaton_chars in (10**6, 40):  # one slice of the benchmark, then several
        rows = find_benchmark_passages(docs, benchmark, automaton_chars).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            assert (r.n_words, r.n_hit, r.item_ids) == brute_force(TEXTS[r.doc_id], ITEMS), TEXTS[r.doc_id]


def test_spans_point_into_the_original(spark):
    text = "ça 𝔘: " + LONG + " end"
    row = find_benchmark_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                  spark.createDataFrame(ITEMS, "item_id long, text string")).first()
    assert [text[s.start:s.end] for s in row.spans] == [LONG[:-1]]


def test_empty_tables_and_items_without_id(spark):
    docs = spark.createDataFrame([(1, "red green")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first()[1:4] == (2, 0, [])
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
    assert find_benchmark_passages(docs, spark.createDataFrame([(None, "red")], none.schema)).first().item_ids == ["null"]
