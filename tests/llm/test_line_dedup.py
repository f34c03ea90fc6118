from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm import line_dedup
from ledgerlake.llm.line_dedup import find_repeated_lines, without_repeated_lines

LINE = " ".join(f"word{i} stays here" for i in range(40))
ROWS = [(1, f"{LINE}\nalpha beta\n\n--", "a"), (2, "Alpha, BETA!\nonly here\n\n--", "b"), (3, LINE.replace("word7 ", "Word7, "), "c"),
        (4, f"new\n{LINE}\nnew", None), (5, None, "d"), (6, "", "d"), (7, "...\n...", "e"), (None, "alpha beta", "f")]


def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, line string")


def test_later_occurrences_are_found(spark):
    got = {r.doc_id: r.lines for r in find_repeated_lines(docs(spark)).collect()}
    assert got == {2: [0], 3: [0], 4: [1, 2]}


def test_near_copies_are_one_group(spark):
    copies = [(10, LINE), (11, LINE + " x"), (12, LINE + " y z"), (13, " ".join(reversed(LINE.split())))]
    got = find_repeated_lines(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {11, 12} >= {r.doc_id for r in got} and len(got) >= 1  # the reversed line has equal words, but is no near copy


def test_texts_keep_their_other_lines(spark):
    got = {r.doc_id: (r.text, r.line) for r in without_repeated_lines(docs(spark)).collect()}
    want = {d: (t, x) for d, t, x in ROWS if d != 3} | {2: ("only here\n\n--", "b"), 4: ("new", None)}
    assert got == want
    assert without_repeated_lines(docs(spark).limit(0)).count() == 0


def edited(rng, line, edits):
    """line with letters replaced, inserted or removed at random places."""
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "q", "zx"[rng.randrange(2)] + line[at]]) + line[at + 1:]
    return line


def test_near_copies_of_any_length_match_all_pairs(spark):
    rng = Random(4)
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    lines = []
    for n_words in (1, 2, 3, 4, 5, 7, 9, 12, 16, 20, 31, 50):
        for _ in range(12):
            line = " ".join(word() for _ in range(n_words))
            lines += [line, edited(rng, line, rng.randint(1, max(1, len(line) // 11)))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").cache()
    longest = F.greatest(F.length("a.text"), F.length("b.text"))
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id < b.doc_id")).where(10 * F.levenshtein("a.text", "b.text") <= longest)
    want = {r[0] for r in pairs.select("b.doc_id").collect()}
    assert len(want) > 100
    assert {r.doc_id for r in find_repeated_lines(docs).collect()} == want


def test_long_lines_with_words_in_another_order_stay(spark):
    words = [f"item{i * i}" for i in range(900)]
    line = " ".join(words)
    docs = [(1, line), (2, " ".join(words[450:] + words[:450])), (3, line.replace("item4 ", "item5 "))]
    assert len(line) > 5000
    assert [r.doc_id for r in find_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()] == [3]


def test_scratch_tables_take_less_room_than_the_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "run_folder", lambda *_: str(tmp_path))
    rng = Random(5)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 5))) for _ in range(60)]
    lines = [" ".join(rng.choices(words, k=60)) for _ in range(4000)]
    assert find_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).count() == 0
    assert sum(x.stat().st_size for x in tmp_path.rglob("*.parquet")) < sum(map(len, lines))


def test_lines_that_share_only_a_passage_need_no_comparison():
    rng = Random(6)
    syllables = ["".join(rng.choices("aeinorsthld", k=rng.randint(2, 3))) for _ in range(40)]
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    passage = prose(10)
    lines = [f"{prose(30)} {passage} {prose(30)}" for _ in range(200)]
    copies = [edited(rng, line, len(line) // 10 - 1) for line in lines]

    def left(pairs):
        sides = []
        for texts in zip(*pairs):
            batch = pa.RecordBatch.from_pydict({"node": pa.array(range(len(texts)), pa.int64()), "text": list(texts)})
            sides.append(pa.Table.from_batches(line_dedup._count_triples(iter([batch]))))
        sizes = pa.array([max(map(len, pair)) for pair in pairs], pa.int32())
        rows = pa.table({"a": sides[0]["node"], "b": sides[1]["node"], "counts_a": sides[0]["counts"], "counts_b": sides[1]["counts"], "size": sizes})
        return sum(x.num_rows for x in line_dedup._may_be_near(iter(rows.combine_chunks().to_batches())))

    assert left(list(zip(lines, copies))) == 200
    assert left(list(zip(lines, lines[1:]))) < 60
