"""Find passages of benchmark questions and answers inside documents.

Texts are normalised to words: A-Z become a-z, and everything but digits, these
letters and characters beyond ASCII separates words. Each ten consecutive words
of a benchmark item are a window; a shorter item is one window. One
Aho-Corasick automaton holds all windows as sequences of word numbers and scans
each document once, so the work per document does not depend on the size of the
benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_class, find_words, text_blocks

WINDOW_WORDS = 10
#: Benchmark text held by one automaton; larger benchmarks take several passes over each batch of documents.
AUTOMATON_CHARS = 20_000_000
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_SCHEMA = "doc_id long, text string, n_words long, hits array<int>, item_ids array<string>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
                    ("hits", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string()))])


def _automaton(items: list[tuple[str, str]]) -> tuple[np.ndarray, ahocorasick.Automaton, int]:
    """The sorted word hashes of the items, the automaton over their numbers, and its shortest window."""
    sequences = []
    for _, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        sequences.append(find_words(data, np.array([0, len(data)]), WORD_BYTES).hashes)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
    windows: dict[tuple[int, ...], set[str]] = {}
    for (item_id, _), hashes in zip(items, sequences):
        numbers = (np.searchsorted(vocabulary, hashes) + 1).tolist()
        width = min(WINDOW_WORDS, len(numbers))
        for at in range(len(numbers) - width + 1 if width else 0):
            windows.setdefault(tuple(numbers[at:at + width]), set()).add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, item_ids in windows.items():
        automaton.add_word(window, (len(window), item_ids))
    automaton.make_automaton()
    return vocabulary, automaton, min(map(len, windows), default=0)


def _scan(items: list[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton, shortest = _automaton(items)
        for batch in batches:
            texts = batch.column("text")
            counts, hits, found = [], batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
            for first, _, data, offsets in text_blocks(texts):
                words = find_words(data, offsets, WORD_BYTES)
                counts.append(np.diff(words.first_of_text))
                if not shortest or not len(words.hashes):
                    continue
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                numbers = np.where(vocabulary[at] == words.hashes, at + 1, 0)
                # Runs of benchmark words within one text; only these can hold a window.
                breaks = np.zeros(len(numbers) + 1, bool)
                breaks[words.first_of_text] = breaks[-1] = True
                known = numbers > 0
                begins = np.flatnonzero(known & (breaks[:-1] | np.append(True, ~known[:-1])))
                ends = np.flatnonzero(known & (breaks[1:] | np.append(~known[1:], True))) + 1
                long_enough = ends - begins >= shortest
                begins, ends = begins[long_enough], ends[long_enough]
                of_text = np.searchsorted(words.first_of_text, begins, side="right") - 1
                for begin, end, row in zip(begins.tolist(), ends.tolist(), of_text.tolist()):
                    start = begin - int(words.first_of_text[row])
                    for last, (width, item_ids) in automaton.iter(tuple(numbers[begin:end].tolist())):
                        hits[first + row] += [start + last - width + 1, start + last + 1]
                        found[first + row] += item_ids
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), texts, pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
                pa.array([_merged(x) for x in hits], pa.list_(pa.int32())),
                pa.array([sorted(set(x)) for x in found], pa.list_(pa.string()))], schema=_ARROW)

    return scan


def _merged(ranges: list[int]) -> list[int]:
    """Overlapping or touching ranges, given flat as start, end, start, end..., joined and in order."""
    out: list[int] = []
    for start, end in sorted(zip(ranges[::2], ranges[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by the character ranges of its hit words in the original."""
    for batch in batches:
        spans = []
        for text, hits in zip(batch.column("text"), batch.column("hits").to_pylist()):
            if hits:
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                words = find_words(data, np.array([0, len(data)]), WORD_BYTES)
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                hits = [int(characters[words.starts[at] if k % 2 == 0 else words.ends[at - 1]]) for k, at in enumerate(hits)]
            spans.append([{"start": a, "end": b} for a, b in zip(hits[::2], hits[1::2])])
        n_hit = [sum(x[1::2]) - sum(x[::2]) for x in batch.column("hits").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(n_hit, pa.int64()), batch.column("item_ids"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])


def with_full_window(benchmark: DataFrame) -> DataFrame:
    """The items of benchmark whose text has the words of at least one full window."""
    return benchmark.where(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= WINDOW_WORDS)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Words of every document that belong to a benchmark window: one row per row of docs (doc_id, text).

    Returns doc_id, n_words, n_hit (words inside any window's occurrence),
    item_ids (items of benchmark (item_id, text) with such windows, sorted as
    strings) and spans (their start and end characters in the original text,
    overlapping ones joined). Null texts have no words; an item without id takes
    part under the name "null". Repeated items count once. Benchmark texts reach
    the tasks in slices of about automaton_chars characters, each with an
    automaton of its own.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(chars / automaton_chars))
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
                          F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("item_ids"))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        scanned = scanned.mapInArrow(_scan([tuple(row) for row in part.collect()]), _SCHEMA)
    return scanned.mapInArrow(_located, "doc_id long, n_words long, n_hit long, item_ids array<string>, "
                                        "spans array<struct<start: int, end: int>>")
