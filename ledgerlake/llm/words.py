"""Words and word shingles of many texts at once, as numpy arrays.

Python tasks receive texts as Arrow columns. These helpers find the words of a
whole block of texts with array operations on its UTF-8 bytes, and give every
word a 64-bit hash that depends on its bytes only (A-Z count as a-z).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
SHINGLE_WORDS = 5

_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_WEIGHTS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first:last + 1] = True
    return flags


WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_WHITE_SPACE = ~WHITE_SPACE


@dataclass
class Words:
    """The words of a block: hash, byte range, and the first word of each text (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_of_text: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about block_bytes: first row, end row, bytes, offsets in them.

    A text is never cut, so a block holds at least one text however long it is.
    Null texts count as empty.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> Words:
    """Maximal runs of word bytes within each text of a block, with their hashes."""
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = word_bytes[data]
    follows = np.zeros(n + 1, bool)
    follows[1:] = inside
    follows[edge] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    leads = np.zeros(n + 1, bool)
    leads[:-1] = inside
    leads[edge] = False
    ends = np.flatnonzero(inside & ~leads[1:]) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n)[starts]) if len(starts) else starts.astype(np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Hashes of each SHINGLE_WORDS consecutive words of one text; fewer words make one shingle, none make none."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    width = min(n, SHINGLE_WORDS)
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total += word_hashes[k:n - width + 1 + k] * _WORD_WEIGHTS[k]
    return mix(total)


def range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes these ranges of values; equal ranges have equal hashes wherever they are."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n), out=sums[1:])
    back = _power_table(_BASE_INVERSE, n + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


def odd_counts(hashes: np.ndarray, rows: np.ndarray, n_rows: int, n_bits: int) -> list[bytes]:
    """For each row, which of n_bits classes of hashes it has an odd number of times.

    Two rows differ in at most as many bits as there are hashes that only one has.
    """
    counts = np.bincount(rows * n_bits + (hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_rows * n_bits)
    return [x.tobytes() for x in np.packbits((counts & 1).astype(bool).reshape(n_rows, n_bits), axis=1)]
