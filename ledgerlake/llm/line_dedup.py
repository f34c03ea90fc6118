"""Keep one occurrence of every line of a corpus, near copies included.

Lines are compared by their words alone: case, punctuation and spacing do not
count. Equal lines are found by a hash. Two lines are near copies when at most a
tenth of the characters of the longer one has to be edited to get the other, and
every connected group of them keeps its first occurrence.

Candidates share an unedited piece. A short line with k edits allowed is cut into
k + 1 pieces, one of which every near copy has at nearly the same place, so none
is missed. A longer line has too many pieces for that; it is found by those of its
stretches of a few characters that have the smallest hashes. Lines that share a
piece are paired if its places and their lengths fit. Counts of letter triples then
rule out most that are no near copies, and edit distance decides on the rest.

Pieces outnumber lines many times. They travel packed, about ten bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.edit_distance import within_edits
from ledgerlake.llm.linking import Tables, connected_components, group_similar
from ledgerlake.llm.words import byte_class, mix, range_hashes, text_blocks
from ledgerlake.tables import little_disk, run_folder

#: A near copy has at most one edit for so many characters of the longer line.
CHARS_PER_EDIT = 10
#: Lines from this length on are found by stretches, shorter ones by pieces.
LONG_CHARS = 60
#: Long lines meet only within a class of lengths; each class reaches so many times as far as the one before.
CLASS_RATIO = 1.5
#: Characters of a stretch, by class; the last also holds for longer lines, which have longer unedited parts.
STRETCH_CHARS = np.array([11, 12, 12, 13, 14])
#: Stretches that stand for a line, about, by class. Their hashes are the smallest, so near copies choose the same ones.
STRETCHES = np.array([28, 32, 32, 34, 36])
#: Text handled at a time.
BLOCK_BYTES = 1_000_000
#: Lines whose pieces meet in one task, about, if all their pieces did.
LINES_PER_RANGE = 20_000
#: Pairs for each line of a bucket, from which on the bucket is left to group_similar, and the neighbours looked at.
MOST_PAIRS, MOST_NEIGHBOURS = 32, 4096
#: Classes of letter triples that are counted, each up to 15.
TRIPLE_CLASSES = 256
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def _normal_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines with words of lower-cased texts: doc_id, line, key (a hash of the words), text (the words, a space between)."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            breaks = np.zeros(len(data) + 1, np.int32)
            breaks[:-1] = data == ord("\n")
            # A line break counts from the byte after it, and so does the start of a text.
            line_of = np.cumsum(breaks, dtype=np.int32) - breaks
            text_of = np.repeat(np.arange(end - first, dtype=np.int32), np.diff(offsets))
            at = np.flatnonzero(WORD_BYTES[data])
            if not len(at):
                continue
            place = line_of[at] + text_of[at]
            new = np.ones(len(at), bool)
            new[1:] = place[1:] != place[:-1]
            spaced = np.zeros(len(at), bool)
            spaced[1:] = (np.diff(at) > 1) & ~new[1:]
            to = np.arange(len(at)) + np.cumsum(spaced)
            words = np.full(to[-1] + 1, ord(" "), np.uint8)
            words[to] = data[at]
            starts, begin = to[new], at[new]
            ends = np.append(starts[1:], len(words))
            text = text_of[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first).take(pa.array(text)),
                 pa.array(line_of[begin] - line_of[offsets[text]], pa.int32()),
                 pa.array(range_hashes(_BYTE_HASHES[words])(starts, ends).view(np.int64)),
                 pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(words)).astype(np.int32)), pa.py_buffer(words))],
                names=["doc_id", "line", "key", "text"])


def _pieces(length: int) -> list[tuple[int, int, int, int]]:
    """Pieces by which a line of this length meets near copies: length of the longer line, number of the piece, start, end.

    The longer line has each piece in its own place. In the shorter one the edits
    to the left of an intact piece, or those to its right, bound how far it moved.
    """
    found = []
    longest = length
    while longest < LONG_CHARS and longest - length <= longest // CHARS_PER_EDIT:
        edits, shorter_by = longest // CHARS_PER_EDIT, longest - length
        cuts = [longest * k // (edits + 1) for k in range(edits + 2)]
        for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
            moves = range(max(-k, -shorter_by - (edits - k)), min(k, -shorter_by + edits - k) + 1)
            found += [(longest, k, start + move, end + move) for move in moves if start + move >= 0 and end + move <= length]
        longest += 1
    return found


def _length_class(lengths: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(lengths, 1) / LONG_CHARS) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as bytes, first those of the highest place, which are mostly zero and compress well."""
    return b"".join(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns)


def _unpack(packed: bytes, *kinds: type) -> list[np.ndarray]:
    widths = [np.dtype(kind).itemsize for kind in kinds]
    planes = np.frombuffer(packed, np.uint8).reshape(sum(widths), -1)
    ends = np.cumsum(widths)
    return [np.ascontiguousarray(planes[end - width:end].T).view(kind)[:, 0] for kind, width, end in zip(kinds, widths, ends)]


def _describe(n_ranges: int):
    """A function that gives the pieces by which lines meet near copies, packed by range of their hashes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_blocks(batch.column("text"), BLOCK_BYTES):
                texts = batch.column("text").slice(first, end - first).to_pylist()
                nodes = batch.column("node").slice(first, end - first).to_numpy()
                chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
                lengths = np.array([len(x) for x in texts])
                starts = np.cumsum(lengths) - lengths
                hashes = range_hashes(mix(chars + np.uint64(1)))
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for length in np.unique(lengths[lengths < LONG_CHARS]).tolist():
                    of_length = np.flatnonzero(lengths == length)
                    for longest, k, a, b in _pieces(length):
                        piece = hashes(starts[of_length] + a, starts[of_length] + b) + np.uint64(longest * LONG_CHARS + k)
                        found.append((of_length, np.full(len(of_length), a), mix(piece)))
                # The longer line of a pair decides on the class; this one may be the shorter.
                most = lengths * CHARS_PER_EDIT // (CHARS_PER_EDIT - 1)
                own, next_ = _length_class(lengths), _length_class(most)
                for class_ in np.unique(next_[most >= LONG_CHARS]).tolist():
                    long = np.flatnonzero((most >= LONG_CHARS) & ((own == class_) | (next_ == class_)))
                    kind = min(class_, len(STRETCHES) - 1)
                    counts = lengths[long] - STRETCH_CHARS[kind] + 1
                    begins = np.cumsum(counts) - counts
                    at = np.arange(counts.sum()) + np.repeat(starts[long] - begins, counts)
                    stretches = hashes(at, at + STRETCH_CHARS[kind])
                    limits = (np.minimum(1, STRETCHES[kind] / counts) * (2.0**64 - 2048)).astype(np.uint64)
                    chosen = np.flatnonzero(stretches < np.repeat(limits, counts))
                    of_line = long[np.searchsorted(begins, chosen, side="right") - 1]
                    found.append((of_line, at[chosen] - starts[of_line], mix(stretches[chosen] + np.uint64(class_))))
                rows, places, buckets = (np.concatenate(x) for x in zip(*found))
                ranges = ((buckets >> np.uint64(32)) % np.uint64(n_ranges)).astype(np.int64)
                order = np.lexsort((rows, ranges))
                cuts = np.searchsorted(ranges[order], np.arange(n_ranges + 1))
                packs, of_range = [], np.flatnonzero(np.diff(cuts))
                for k in of_range:
                    x = order[cuts[k]:cuts[k + 1]]
                    packs.append(_pack(buckets[x].astype(np.uint32), np.diff(nodes[rows[x]], prepend=0), lengths[rows[x]].astype(np.uint32), places[x].astype(np.uint32)))
                yield pa.RecordBatch.from_arrays([pa.array(of_range, pa.int32()), pa.array(packs, pa.binary())], names=["range", "pieces"])
    return describe


def _meet(table: pa.Table) -> pa.Table:
    """Lines that share a piece of one range, as pairs (a, b); of crowded buckets the members: bucket, a, and as b the length."""
    parts = [_unpack(x.as_py(), np.uint32, np.int64, np.uint32, np.uint32) for x in table.column("pieces")]
    bucket, size, place = (np.concatenate([x[k] for x in parts]).astype(np.int64) for k in (0, 2, 3))
    node = np.concatenate([np.cumsum(x[1]) for x in parts])
    order = np.argsort(bucket)
    same = np.diff(bucket[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((size[order], bucket[order]))]
    bucket, node, size, place = (x[order] for x in (bucket, node, size, place))
    group = np.cumsum(np.diff(bucket, prepend=-1) != 0) - 1
    members = np.bincount(group)
    found, crowded = np.zeros(len(members), np.int64), np.zeros(len(members), bool)
    pairs, counted, apart, at = [(group[:0], group[:0])], 1, 0, np.arange(len(group))
    while len(at):
        apart += 1
        at = at[:np.searchsorted(at, len(group) - apart)]
        to = at + apart
        # Sizes ascend within a bucket, so who is too short for this neighbour is so for all later ones.
        at = at[(group[at] == group[to]) & (size[to] - size[to] // CHARS_PER_EDIT <= size[at])]
        to = at + apart
        moved = np.abs(place[at] - place[to]) + np.abs(size[at] - place[at] - size[to] + place[to])
        near = (moved <= size[to] // CHARS_PER_EDIT) & (node[at] != node[to])
        pairs.append((at[near], to[near]))
        if apart & (apart - 1) == 0:
            found += np.bincount(group[np.concatenate([x for x, _ in pairs[counted:]])], minlength=len(members))
            counted = len(pairs)
            crowded |= found > MOST_PAIRS * members
            if apart == MOST_NEIGHBOURS:
                crowded[group[at]] = True
            at = at[~crowded[group[at]]]
    left, right = (np.concatenate(x) for x in zip(*pairs))
    left, right = (x[~crowded[group[left]]] for x in (left, right))
    a, b = np.maximum(node[left], node[right]), np.minimum(node[left], node[right])
    order = np.lexsort((b, a))
    order = order[(np.diff(a[order], prepend=-1) != 0) | (np.diff(b[order], prepend=-1) != 0)]
    rest = np.flatnonzero(crowded[group])
    of_range = table.column("range")[0].as_py() << 32 if len(table) else 0
    return pa.table({"bucket": pa.concat_arrays([pa.nulls(len(order), pa.int64()), pa.array(bucket[rest] + of_range)]),
                     "a": np.concatenate([a[order], node[rest]]), "b": np.concatenate([b[order], size[rest]])})


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every line the counts of its letter triples by class, two to a byte."""
    for batch in batches:
        # Short lines have more counts than letters, so fewer are handled at a time.
        for first, end, _, _ in text_blocks(batch.column("text"), BLOCK_BYTES // 4):
            texts = batch.column("text").slice(first, end - first).to_pylist()
            chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
            sizes = np.array([len(x) for x in texts])
            line = np.repeat(np.arange(len(texts)), sizes)
            triples = chars[:-2] | chars[1:-1] << np.uint64(21) | chars[2:] << np.uint64(42)
            kinds = (mix(triples) % np.uint64(TRIPLE_CLASSES)).astype(np.int64)
            within = line[:-2] == line[2:]
            counts = np.bincount((line[:-2] * TRIPLE_CLASSES + kinds)[within], minlength=len(texts) * TRIPLE_CLASSES)
            counts = np.minimum(counts, 15).astype(np.uint8).reshape(len(texts), TRIPLE_CLASSES)
            packed = counts[:, ::2] << 4 | counts[:, 1::2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, end - first), pa.array(sizes, pa.int32()), pa.array([x.tobytes() for x in packed], pa.binary())],
                names=["node", "size", "counts"])


def _may_be_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose counts of letter triples do not rule out that they are near copies: an edit takes at most three away and adds three."""
    for batch in batches:
        sides = [np.frombuffer(b"".join(batch.column(f"counts_{x}").to_pylist()), np.uint8).reshape(len(batch), -1) for x in "ab"]
        gone, added = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for left, right in ((sides[0] >> 4, sides[1] >> 4), (sides[0] & 15, sides[1] & 15)):
            more = left.astype(np.int8) - right.astype(np.int8)
            gone += np.maximum(more, 0).sum(axis=1)
            added += np.maximum(-more, 0).sum(axis=1)
        near = np.maximum(gone, added) <= batch.column("size").to_numpy() // CHARS_PER_EDIT * 3
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines (a, b, text_a, text_b) that are near copies."""
    for batch in batches:
        near = within_edits(batch.column("text_a"), batch.column("text_b"), CHARS_PER_EDIT)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, lines (their numbers in the text, from 0, ascending).

    docs has doc_id and text; documents without such lines are absent. Earlier
    means in a document with a smaller doc_id, or higher up in the same one.
    Lines without words are never repeated ones, and rows with a null doc_id or
    text take no part. Lines are equal if 64-bit hashes of their words are. Near
    copies of under 60 characters are all found. Of longer ones with a full tenth
    of their characters changed at random places up to one pair in 100 is missed,
    less the longer they are, and hardly any with fewer changes.
    """
    spark = docs.sparkSession
    tables = Tables(run_folder(spark, "line_dedup"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).dropna()
    found = texts.mapInArrow(_normal_lines, "doc_id long, line int, key long, text string")
    with little_disk(spark):
        lines = tables.store(found.select("doc_id", "line", "key"))
        distinct = tables.store(found.select("key", "text").dropDuplicates(["key"]).withColumn("node", F.monotonically_increasing_id()))
        components = _group_near_copies(distinct.select("node", "text"), tables)
        grouped = tables.store(distinct.select("node", "key").join(components, "node").select("key", "component"))
    of_group = lines.join(grouped, "key", "left").withColumn(
        "group", F.struct(F.col("component").isNull().alias("alone"), F.coalesce("component", "key").alias("id")))
    kept = of_group.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    repeated = of_group.join(kept, "group").where(F.struct("doc_id", "line") != F.col("kept"))
    return repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _group_near_copies(texts: DataFrame, tables: Tables) -> DataFrame:
    """Components (node, component) of near copies among different lines (node, text); lines without one are absent."""
    spark = texts.sparkSession
    n_ranges = texts.count() // LINES_PER_RANGE + 1
    pieces = texts.mapInArrow(_describe(n_ranges), "range int, pieces binary")
    met = tables.store(pieces.groupBy("range").applyInArrow(_meet, "bucket long, a long, b long"))
    counts = tables.store(texts.mapInArrow(_count_triples, "node long, size int, counts binary"))

    def compare(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(counts.toDF(x, f"size_{x}", f"counts_{x}"), x)
        sizes = pairs.select("a", "b", "counts_a", "counts_b", F.greatest("size_a", "size_b").alias("size"))
        likely = tables.store(sizes.mapInArrow(_may_be_near, "a long, b long"))
        # Few lines are left. Only their texts travel with the pairs.
        asked = tables.store(likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct())
        asked = tables.store(texts.join(asked, "node", "left_semi"))
        for x in "ab":
            likely = likely.join(asked.toDF(x, f"text_{x}").hint("merge"), x)
        near = likely.select("a", "b", "text_a", "text_b").mapInArrow(_near_copies, "a long, b long")
        return tables.store(near.withColumn("likeness", F.lit(1.0)))

    links = compare(met.where("bucket is null").select("a", "b").distinct()).select("a", "b")
    crowded = met.where("bucket is not null").select("bucket", F.col("a").alias("node"), F.col("b").alias("size"))
    if not crowded.isEmpty():
        # compare has decided already, so nothing is left to confirm.
        groups = group_similar(crowded, compare, lambda similar: similar.select("a", "b"), tables, 1 - 1 / CHARS_PER_EDIT - 1e-9)
        links = links.union(groups.toDF("a", "b"))
    return connected_components(links, tables)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with repeated lines cut from text; a document that had nothing else goes.

    All columns stay; n_chars, where there is one, follows the new text.
    Documents that had no words from the start stay as they are.
    """
    repeated = find_repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    joined = docs.join(repeated, docs["doc_id"] == repeated["_doc"], "left")
    cut = joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept))
    cut = cut.where(F.col("_lines").isNull() | F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cut.select(*docs.columns)
