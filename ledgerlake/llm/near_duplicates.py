"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its five-word shingles. Its sketch keeps, for each of
200 buckets of the hash space, the smallest hash as its count of leading zeros
and ten bits of mantissa. Bands of the sketch bring documents together. Documents
that share a band are compared block by block: a bitmap of each set, which grows
with it, rules out nearly all pairs that are not similar, and never one that is.
Of the rest, the agreement of whole sketches (less the expected share of
accidental agreement) tells each document's likeliest partner. The shingle sets
decide on those first. Whatever proves similar needs no comparison among itself any
more, so few pairs are left for the last round, which confirms them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linking import Tables, connected_components
from ledgerlake.llm.words import find_words, mix, odd_counts, shingles, text_blocks
from ledgerlake.tables import run_folder

MIN_SIMILARITY_PERCENT = 75
REGISTERS = 200
BAND_REGISTERS = 5
MANTISSA_BITS = 10
#: Bits in the bitmap of a set, for each shingle about; at least LEAST_BITS.
BITS_PER_SHINGLE = 4
LEAST_BITS = 2048
#: Documents of a band in one block. Two blocks are compared at a time.
BLOCK_DOCUMENTS = 400
#: Rounds in which a document meets its own block only, each time another one, and is confirmed against its likeliest partner there.
PARTNER_ROUNDS = 2

#: For each empty bucket, the order in which it looks for a filled one to copy.
_preference = np.random.default_rng(11).permuted(np.tile(np.arange(REGISTERS, dtype=np.int16), (REGISTERS, 1)), axis=1)


def sketch(distinct: np.ndarray) -> np.ndarray:
    """Registers of a sorted set of 64-bit hashes, not empty."""
    m = np.uint64(REGISTERS)
    bucket = ((distinct >> np.uint64(32)) * m + (((distinct & np.uint64(0xFFFFFFFF)) * m) >> np.uint64(32))) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))  # sorted, so the first is the smallest of its bucket
    within = ((distinct[first] * m) >> np.uint64(11)) + np.uint64(1)
    # As a floating-point number, its exponent is the count of leading zeros, its first mantissa bits follow.
    found = ((within.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(0xFFFF)).astype(np.uint16)
    registers = np.zeros(REGISTERS, np.uint16)
    filled = bucket[first].astype(np.int64)
    registers[filled] = found
    if len(filled) < REGISTERS:
        empty = np.ones(REGISTERS, bool)
        empty[filled] = False
        registers[empty] = found[_preference[empty][:, filled].argmin(1)]
    return registers


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Share of agreeing registers, less what different smallest hashes agree by accident."""
    accident = 0.7 * 2.0**-MANTISSA_BITS * n_left * n_right / np.maximum(1, n_left + n_right) ** 2
    return ((left == right).mean(1) - accident) / (1 - accident)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, sketches, bitmaps = [], [], [], []
        for first, end, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets)
            for row in range(end - first):
                hashes = words.hashes[words.first_of_text[row]:words.first_of_text[row + 1]]
                distinct = np.unique(shingles(hashes))
                sizes.append(len(distinct))
                if not len(distinct):
                    keys.append(None), sketches.append(None), bitmaps.append(None)
                    continue
                # Equal sets have equal keys; they need not have equal texts.
                keys.append(np.array([distinct.sum(), mix(distinct ^ np.uint64(77)).sum()]).tobytes())
                sketches.append(sketch(distinct).tobytes())
                bits = max(LEAST_BITS, 1 << (BITS_PER_SHINGLE * len(distinct) - 1).bit_length())
                bitmaps += odd_counts(distinct, np.zeros(len(distinct), np.int64), 1, bits)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                          pa.array(sketches, pa.binary()), pa.array(bitmaps, pa.binary())],
                                         names=["doc_id", "n_shingles", "set_key", "sketch", "bitmap"])


def _possible(bitmaps: list[bytes], sizes: np.ndarray, components: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components, and of different blocks if there are two, that their bitmaps allow to be similar.

    Similar sets have at most a seventh of their shingles for themselves, and no
    more differing bits than such shingles. So the wider bitmap of a pair has at
    most twice the bits of the other, and folds to its width.
    """
    found, two_blocks = [np.zeros((2, 0), np.int64)], (blocks != blocks[0]).any()
    lengths = np.array([len(b) for b in bitmaps])
    bits = lambda rows: np.frombuffer(b"".join(bitmaps[i] for i in rows), np.uint64).reshape(len(rows), -1)
    for length in np.unique(lengths):
        narrow, wide = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        left = bits(narrow)
        for others, right in ((narrow, left), (wide, _folded(bits(wide)) if len(wide) else None)):
            if not len(others):
                continue
            differing = np.zeros((len(narrow), len(others)), np.int64)
            for k in range(left.shape[1]):
                differing += np.bitwise_count(left[:, k, None] ^ right[None, :, k])
            allowed = (100 - MIN_SIMILARITY_PERCENT) * (sizes[narrow][:, None] + sizes[others])
            fit = ((100 + MIN_SIMILARITY_PERCENT) * differing <= allowed) & (components[narrow][:, None] != components[others])
            if two_blocks:
                fit &= blocks[narrow][:, None] != blocks[others]
            pairs = np.nonzero(np.triu(fit) if others is narrow else fit)
            found.append(np.stack([narrow[pairs[0]], others[pairs[1]]]))
    return tuple(np.concatenate(found, axis=1))


def _folded(bitmaps: np.ndarray) -> np.ndarray:
    """Bitmaps of half as many bits. Bit k counts the hashes that leave k, so its half counts those of bits k and k + half."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


def _candidates(best_only: bool):
    """A function that yields candidate pairs (a, b, likeness) of cells, whose rows stand together."""
    def compare(cell: pa.Table) -> tuple[np.ndarray, ...]:
        nodes, sizes, components, blocks = (cell.column(c).to_numpy() for c in ("node", "n", "component", "block"))
        left, right = _possible(cell.column("bitmap").to_pylist(), sizes, components, blocks)
        sketches = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        likeness = np.concatenate([np.zeros(0)] + [
            estimated_similarity(sketches[left[i:i + 4096]], sketches[right[i:i + 4096]], sizes[left[i:i + 4096]].astype(float), sizes[right[i:i + 4096]].astype(float))
            for i in range(0, len(left), 4096)])
        if best_only:
            left, right, likeness = np.concatenate([left, right]), np.concatenate([right, left]), np.tile(likeness, 2)
            order = np.lexsort((-likeness, left))
            first = order[np.append(True, np.diff(left[order]) != 0)[:len(order)]]
            left, right, likeness = left[first], right[first], likeness[first]
        return nodes[left], nodes[right], likeness

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = rows if rest is None else pa.concat_tables([rest, rows])
            ends = _cell_ends(rest)
            yield from finish(rest, ends[:-1])
            rest = rest.slice(ends[-2] if len(ends) > 1 else 0)
        if rest is not None and len(rest):
            yield from finish(rest, _cell_ends(rest))

    def finish(rows: pa.Table, ends: list[int]) -> Iterator[pa.RecordBatch]:
        found = [compare(rows.slice(a, b - a)) for a, b in zip([0, *ends], ends)]
        if found:
            a, b, likeness = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b) if not best_only else a), pa.array(np.minimum(a, b) if not best_only else b),
                                              pa.array(likeness, pa.float64())], names=["a", "b", "likeness"])

    return run


def _cell_ends(rows: pa.Table) -> list[int]:
    """Where each cell ends, in rows sorted by cell."""
    cell = rows.column("cell").to_numpy()
    return [*(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, end, data, offsets in text_blocks(texts):
        words = find_words(data, offsets)
        for row in range(end - first):
            yield np.unique(shingles(words.hashes[words.first_of_text[row]:words.first_of_text[row + 1]]))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for left, right in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b"))):
            both = len(np.intersect1d(left, right, assume_unique=True))
            similar.append(both > 0 and 100 * both >= MIN_SIMILARITY_PERCENT * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _shared_bands(distinct: DataFrame) -> DataFrame:
    """bucket, node and members for the bands of sketches that several documents share; bands with the same documents are one bucket."""
    band_bytes = 2 * BAND_REGISTERS
    band = lambda i: F.xxhash64(i, F.col("sketch").substr(i * band_bytes + 1, F.lit(band_bytes)))
    members = distinct.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)), band)).alias("band"), "node")
    shared = members.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("together")).where("members > 1")
    return members.join(shared, "band").select(F.xxhash64("together", "members").alias("bucket"), "node", "members").distinct()


def _connect(distinct: DataFrame, texts: DataFrame, tables: Tables) -> DataFrame:
    """node and component of the documents (node, n, sketch, bitmap) that are similar to another; the others are absent."""
    members = tables.store(_shared_bands(distinct))
    links, components = [], distinct.select("node", F.col("node").alias("component")).limit(0)
    for round_ in range(PARTNER_ROUNDS + 1):
        last = round_ == PARTNER_ROUNDS
        known = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_ = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
        blocks = F.expr(f"members div {BLOCK_DOCUMENTS} + 1")
        cells = known.join(open_, "bucket").withColumn("block", F.pmod(F.xxhash64("node", "bucket", F.lit(round_)), blocks)).withColumn("other", F.col("block"))
        if last:  # every two blocks of a bucket meet
            cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        cells = cells.select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "node", "component", "block")
        rows = cells.join(distinct.select("node", "n", "sketch", "bitmap"), "node").repartition("cell").sortWithinPartitions("cell")
        pairs = rows.mapInArrow(_candidates(not last), "a long, b long, likeness double")
        if not last:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        pairs = tables.store(pairs.select("a", "b").distinct())
        if pairs.isEmpty():
            continue
        # Texts without a pair are dropped at the scan, before any shuffle.
        sides = [texts.toDF(x, f"text_{x}").join(pairs.select(x), x, "left_semi") for x in "ab"]
        confirmed = tables.store(pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_confirm, "a long, b long").distinct())
        if confirmed.isEmpty():
            continue
        links.append(confirmed)
        components = connected_components(reduce(DataFrame.union, links), tables)
    return components


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when their sets of five-word shingles overlap by 75
    percent or more; a text of fewer words is one shingle, and one without words
    is linked with nothing. component_id is the smallest doc_id reachable over
    links. Documents with equal sets are joined first and compared as one. A pair
    of exactly 75 percent shares no band, and is missed, about twice in 100,000
    cases. Rows that repeat a doc_id are one document for the links of others.
    """
    spark = docs.sparkSession
    tables = Tables(run_folder(spark, "near_duplicates"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = tables.store(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_key binary, sketch binary, bitmap binary"))
    distinct = tables.store(described.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch"),
        F.any_value("bitmap").alias("bitmap")))
    components = _connect(distinct, texts, tables)
    first = distinct.select("set_key", "node")
    grouped = described.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left").join(components, "node", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
