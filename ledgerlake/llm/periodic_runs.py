"""Stretches of text that repeat one word sequence again and again, found and collapsed.

A run is a stretch of words with a period: words that many places apart are
equal. Every word of a run stands in it twice at least, so a word that occurs once
within a segment of text is in no run there and splits the segment. Its parts hold
fewer copies of other words and split again, until little is left of ordinary
text. Only what survives is compared with itself at a lag. Short lags are tried
one by one. For lags from w up to 2w, word sequences half as long as w are taken
at every w/2 words and looked up by hash: a run of such a period has one that
returns after exactly its period. So long texts cost little more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import find_words, mix, range_hashes, text_blocks

#: A run has this many words at least, and at least two periods.
MIN_WORDS = 12
#: Periods below this are tried one by one.
SHORT_PERIODS = 16
#: Splitting ends when a round removes less than this share of the words it looked at; the lag scan is exact either way.
LEAST_GAIN = 1 / 64
#: Hashes compared at a time.
COMPARED = 1 << 20

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in runs, and the segment of each.

    words holds a number for each word, segment the text it is in. Words that
    occur once in their segment split it, over and over, and segments too short
    for a run go.
    """
    at = np.arange(len(words))
    while len(at):
        _, which, counts = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        stay = counts[which] > 1
        before, at, segment = len(at), at[stay], segment[stay]
        if not len(at):
            break
        begins = np.append(True, (np.diff(at) > 1) | (np.diff(segment) != 0))
        segment = np.cumsum(begins) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS
        at, segment = at[long], segment[long]
        if before - len(at) <= before * LEAST_GAIN:
            break
    return at, segment


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of at least that many true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _reach(runs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The farthest end of a run that starts at or before each place; 0 where none does. Runs have start, end and period."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    return np.append(np.maximum.accumulate(runs[:, 1]), 0)[np.searchsorted(runs[:, 0], places, side="right") - 1]


def _with_period(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray, period: int) -> np.ndarray:
    """runs and those of a period above all of theirs; one inside an earlier run has a smaller period and is left out."""
    new = _reach(runs, starts) < ends
    return np.concatenate([runs, np.stack([starts[new], ends[new], np.full(new.sum(), period)], axis=1)]) if new.any() else runs


def _equal_stretch(x: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The maximal stretch around a place in which every word equals the one lag words on."""
    start, end, step = at, at, 64
    while end + lag < len(x):
        same = x[end:end + step][:len(x) - lag - end] == x[end + lag:end + lag + step]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), 2 * step
    step = 64
    while start > 0:
        low = max(0, start - step)
        same = x[low:start] == x[low + lag:start + lag]
        if not same.all():
            start -= int(same[::-1].argmin())
            break
        start, step = low, 2 * step
    return start, end


def _with_long_periods(x: np.ndarray, longest: int, runs: np.ndarray) -> np.ndarray:
    """runs and those with periods from SHORT_PERIODS on; longest is the length of the longest segment."""
    hashes = range_hashes(mix(x.astype(np.uint64)))
    shortest = SHORT_PERIODS
    while 2 * shortest <= longest:
        width = shortest // 2
        grams = hashes(np.arange(len(x) - width + 1), np.arange(width, len(x) + 1))
        lags = np.arange(shortest, 2 * shortest)
        places = np.arange(0, len(grams) - shortest, width)
        inner = runs[runs[:, 2] <= width]
        hits = []
        for i in range(0, len(places), max(1, COMPARED // shortest)):
            some = places[i:i + max(1, COMPARED // shortest), None]
            there = some + lags
            # Within a run whose period is no wider than the sequences, only multiples of it return, and they find nothing new.
            known = _reach(inner, some[:, 0])[:, None] >= there + width
            place, lag = np.nonzero((grams[np.minimum(there, len(grams) - 1)] == grams[some]) & (there < len(grams)) & ~known)
            hits.append(np.stack([lags[lag], some[place, 0]], axis=1))
        hits = np.concatenate(hits) if hits else np.zeros((0, 2), np.int64)
        hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
        for lag in np.unique(hits[:, 0]).tolist():
            seen, starts, ends = -1, [], []
            for place in hits[np.searchsorted(hits[:, 0], lag):np.searchsorted(hits[:, 0], lag, side="right"), 1].tolist():
                if place >= seen:
                    start, seen = _equal_stretch(x, place, lag)
                    if seen - start >= lag:
                        starts.append(start), ends.append(seen + lag)
            runs = _with_period(runs, np.array(starts, np.int64), np.array(ends, np.int64), lag)
        shortest *= 2
    return runs


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in a sequence of words: first word, end and smallest period, by first word and period.

    words and text hold one whole number for each word: which word it is, and
    which text it is in, ascending. Runs do not cross texts.
    """
    at, segment = surviving_segments(words, text)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # A number of its own between segments keeps stretches from crossing.
    places = np.arange(len(at)) + segment
    x = np.arange(places[-1] + 1) + words.max() + 1
    x[places] = words[at]
    found = np.zeros((0, 3), np.int64)
    for period in range(1, min(SHORT_PERIODS, len(x))):
        starts, ends = _stretches(x[:-period] == x[period:], max(MIN_WORDS, 2 * period) - period)
        found = _with_period(found, starts, ends + period, period)
    found = _with_long_periods(x, int(np.bincount(segment).max()), found)
    first = at[np.searchsorted(places, found[:, 0])]
    found = np.stack([first, first + found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets)
            exact = range_hashes(mix(data.astype(np.uint64) + np.uint64(1)))(words.starts, words.ends)  # case counts here
            of_text = np.repeat(np.arange(end - first), np.diff(words.first_of_text))
            found = find_runs(np.unique(exact, return_inverse=True)[1], of_text)
            ends = np.searchsorted(found[:, 0], words.first_of_text)
            collapsed = []
            for row in range(end - first):
                kept = data[offsets[row]:offsets[row + 1]].tobytes().split()
                begin = words.first_of_text[row]
                if ends[row] < ends[row + 1]:
                    drop = np.zeros(len(kept), bool)
                    for start, stop, period in found[ends[row]:ends[row + 1]] - [begin, begin, 0]:
                        drop[start + period:stop] = True
                    kept = [kept[i] for i in np.flatnonzero(~drop)]
                collapsed.append(b" ".join(kept))
            starts = found[:, 0] - words.first_of_text[of_text[found[:, 0]]] if len(found) else found[:, 0]
            runs = pa.StructArray.from_arrays([pa.array(starts), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])], fields=list(_ARROW_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For every row of docs (doc_id, text): doc_id, runs and collapsed, the text with each run cut to its first period.

    runs holds start (number of the first word), length in words and smallest
    period of each run, by start and then period. Words are separated by white
    space and equal only in the same case. A word goes if any run has it behind its first
    period; the others are joined by single spaces. A null text counts as
    empty, and rows that repeat a doc_id are told apart by nothing else.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_describe, f"doc_id long, runs {RUNS_TYPE}, collapsed string")
