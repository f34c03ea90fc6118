"""Edit distance of many pairs of texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Cells of all pairs' tables that are filled in one step, about; they fit in a processor's cache.
STEP_CELLS = 65_536


def _columns(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """A column of characters for each text, after a first row of zeros."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    table = np.zeros((len(texts), lengths.max() + 1), np.int16 if chars.max(initial=0) < 2**15 else np.int32)
    inside = np.arange(table.shape[1]) <= lengths[:, None]
    inside[:, 0] = False
    table[inside] = chars
    return np.ascontiguousarray(table.T)


def _distances(left: list[str], right: list[str], most: int) -> np.ndarray:
    """Edits between the texts of each pair; any number over most if there are more.

    The cells (i, j) with equal i + j depend on earlier ones only, so they are filled
    together for all pairs. A cell whose i and j differ by more than most needs more edits.
    """
    sizes = np.array([[len(x) for x in left], [len(x) for x in right]])
    n, m = sizes.max(axis=1).tolist()
    a, b = _columns(left, sizes[0]), _columns(right, sizes[1])
    # One type for characters and distances, so that no step converts them.
    kind = np.result_type(a, b, np.int16 if n + m + most < 2**14 else np.int32)
    a, b = a.astype(kind, copy=False), b[::-1].astype(kind, copy=False)
    ends = sizes.sum(axis=0)
    order = np.argsort(ends)
    ending = np.searchsorted(ends[order], np.arange(n + m + 2))
    far = np.iinfo(kind).max // 2
    # Row i + 1 is for the first i characters on the left.
    before, last, now = (np.full((n + 3, len(left)), far, kind) for _ in range(3))
    room = np.empty((most + 2, len(left)), kind)
    found = np.full(len(left), far, np.int64)
    for s in range(n + m + 1):
        low, high = max(0, s - m, (s - most + 1) // 2), min(n, s, (s + most) // 2)
        cells = now[low + 1:high + 2]
        if s:
            np.minimum(last[low:high + 1], last[low + 1:high + 2], out=cells)
            cells += 1
            changed = np.bitwise_xor(a[low:high + 1], b[m - s + low:m - s + high + 1], out=room[:high + 1 - low])
            np.minimum(changed, 1, out=changed)
            changed += before[low:high + 1]
            np.minimum(cells, changed, out=cells)
        else:
            cells[:] = 0
        now[low] = now[high + 2] = far
        done = order[ending[s]:ending[s + 1]]
        if len(done):
            inside = done[(sizes[0, done] >= low) & (sizes[0, done] <= high)]
            found[inside] = now[sizes[0, inside] + 1, inside]
        before, last, now = last, now, before
        if s % 32 == 31 and min(last[low:high + 2].min(), before[low:high + 2].min()) > most:
            break
    return found


def within_edits(left: pa.Array, right: pa.Array, chars_per_edit: int) -> np.ndarray:
    """Which pairs of texts differ by at most one edit for so many characters of the longer one."""
    sizes = np.array([pc.utf8_length(x) for x in (left, right)], np.int64).reshape(2, -1)
    most = sizes.max(axis=0, initial=0) // chars_per_edit
    near = np.zeros(len(most), bool)
    order = np.flatnonzero(np.abs(sizes[0] - sizes[1]) <= most)
    order = order[np.argsort(most[order])]
    while len(order):
        # Pairs of like length share the steps.
        least = int(most[order[0]])
        alike = np.searchsorted(most[order], least + least // 4, side="right")
        x, order = np.split(order, [min(alike, max(1, STEP_CELLS // (least + 1)))])
        near[x] = _distances(left.take(pa.array(x)).to_pylist(), right.take(pa.array(x)).to_pylist(), int(most[x].max())) <= most[x]
    return near
