from random import Random

from ledgerlake.llm.passage_dedup import cut_repeated_passages, shared_anchors


def brute_force(rows):
    texts = {d: (t or "").encode() for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 49):
            first.setdefault(texts[d][i:i + 50], d)
    out = {}
    for d, t in texts.items():
        covered = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                covered[i:i + 50] = b"\x01" * 50
        kept = bytes(b for b, c in zip(t, covered) if not c)
        out[d] = (kept, sum(covered), sum(c and (not i or not covered[i - 1]) for i, c in enumerate(covered)))
    return out


def test_bytes_match_a_plain_search(spark):
    rng = Random(8)
    word = lambda: "".join(rng.choices("abcdeéß ", k=12))
    shared = ["".join(word() for _ in range(n)) for n in (4, 5, 9, 60)] + ["a" * 300, "x" * 49, "x" * 50]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.4 else word() for _ in range(rng.randint(0, 12)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, shared[3]), (203, shared[3]), (204, shared[3] * 30), (-5, shared[2] + "end")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_no_documents(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_text_with_a_shared_anchor_is_sorted(spark):
    rng = Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = text(60)
    rows = [(i, text(2000)) for i in range(40)] + [(50, text(500) + passage), (51, passage + text(500)), (52, passage[:49]), (53, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: len(r.anchors) for r in shared_anchors(docs, 4).collect()}
    assert set(found) == {50, 51} and max(found.values()) < 10
