"""Cut passages that an earlier document already has, byte for byte, by sorted suffixes.

Every 50-byte string of a text is filed under its anchor: the 16 bytes in it
with the lowest hash. Equal strings have equal anchors, so suffixes need sorting
only among those of one anchor, and only if several documents have it. Hashes of
all anchors tell which these are; most text drops out there. The other suffixes are
dealt to ranges of the anchors' leading bytes, with splitters from a sample. Each range is sorted by a multikey
sort, eight bytes at a time, which drops a suffix as soon as it is alone; equal
ones left at the end lose all but the smallest doc_id. An anchor never lies in
two ranges, so no match crosses a boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.samples import sampled
from ledgerlake.llm.words import mix, text_blocks

PASSAGE_BYTES = 50
ANCHOR_BYTES = 16
#: Text bytes whose suffixes one range holds, about.
RANGE_TEXT_BYTES = 3_000_000
#: Text bytes whose anchors' hashes are compared at a time, about.
ANCHOR_TEXT_BYTES = 30_000_000
#: Parts at least, so that small tables keep all cores busy too.
ANCHOR_PARTS = 32
SAMPLE_DOCUMENTS = 2_000

_byte_values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_factors = np.random.default_rng(6).integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HEADER = np.dtype([("doc", "<i8"), ("start", "<i4"), ("anchor", "u1"), ("size", "u1")])


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    value = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        value = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value


def _anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 50-byte strings with one anchor: first start, last start, anchor's place, text."""
    n = len(data) - PASSAGE_BYTES + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    value = _byte_values[data]
    for width, factor in zip((1, 2, 4, 8), _factors):
        value = value[:-width] * factor + value[width:]
    value = (mix(value) & ~np.uint64(2**31 - 1)) | np.arange(len(value), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16):
        value = np.minimum(value[:-width], value[width:])
    anchor = (np.minimum(value[:n], value[3:n + 3]) & np.uint64(2**31 - 1)).astype(np.int64)
    sizes = np.diff(offsets)
    inside = np.arange(n) + PASSAGE_BYTES <= np.repeat(offsets[1:], sizes)[:n]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    turns = np.flatnonzero(np.append(True, (np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1)))
    first, last = starts[turns], starts[np.append(turns[1:], len(starts)) - 1]
    return first, last, anchor[first], np.searchsorted(offsets, first, side="right") - 1


def _anchor_hashes(words: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Hashes of the anchors at these places of a block, whose _eight_bytes are words."""
    return mix(words[anchor] + np.uint64(3) * mix(words[anchor + 8]))


def _list_anchors(parts: int):
    """The anchors of every text, dealt to parts by hash: part, doc_ids, anchors (32 bits of their hashes)."""
    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, _, data, offsets in text_blocks(batch.column("text")):
                _, _, anchor, text = _anchored_runs(data, offsets)
                hashes = _anchor_hashes(_eight_bytes(data), anchor)
                part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                first = np.flatnonzero(np.append(True, np.diff(part[order]) != 0)[:len(order)])
                ends = pa.array(np.append(first, len(order)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[order[first]]), pa.ListArray.from_arrays(ends, pa.array(ids[begin + text[order]])),
                     pa.ListArray.from_arrays(ends, pa.array(hashes[order].astype(np.uint32).view(np.int32)))], names=["part", "doc_ids", "anchors"])

    return list_


def _keep_shared(part: pa.Table) -> pa.Table:
    """Of one part, the anchors that several documents have, by document."""
    doc, anchor = (pc.list_flatten(part.column(name)).to_numpy() for name in ("doc_ids", "anchors"))
    order = np.argsort(anchor)
    doc, anchor = doc[order], anchor[order]
    first = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
    shared = np.repeat(np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    doc, anchor = doc[shared], anchor[shared]
    order = np.argsort(doc, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(doc[order]) != 0)[:len(doc)])
    ends = pa.array(np.append(first, len(doc)), pa.int32())
    return pa.table({"doc_id": doc[order[first]], "anchors": pa.ListArray.from_arrays(ends, pa.array(anchor[order]))})


def shared_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """doc_id and anchors (hashes) for the documents of texts that have an anchor in common with another one."""
    listed = texts.dropna().mapInArrow(_list_anchors(parts), "part int, doc_ids array<long>, anchors array<int>")
    shared = listed.groupBy("part").applyInArrow(_keep_shared, "doc_id long, anchors array<int>")
    return shared.groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            anchors = _eight_bytes(data)[_anchored_runs(data, offsets)[2]]
            yield pa.RecordBatch.from_arrays([pa.array((anchors >> np.uint64(1)).astype(np.int64))], names=["leading"])


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def _repeats_run(words: np.ndarray, first: np.ndarray, anchor: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which runs equal one of a smaller doc_id as a whole, by a 64-bit hash of their bytes."""
    content = mix(size.astype(np.uint64) * np.uint64(64) + (anchor - first).astype(np.uint64))
    for at in range(0, int(size.max(initial=0)) - 7, 8):
        more = np.flatnonzero(size >= at + 8)
        content[more] = mix(content[more] * np.uint64(0x9E3779B97F4A7C15) + words[first[more] + at])
    content = mix(content * np.uint64(0x9E3779B97F4A7C15) + words[first + size - 8])
    order = np.argsort(content)
    heads = np.flatnonzero(np.append(True, np.diff(content[order]) != 0)[:len(order)])
    smallest = np.empty(len(doc), np.int64)
    if len(order):
        smallest[order] = np.repeat(np.minimum.reduceat(doc[order], heads), np.diff(np.append(heads, len(order))))
    return doc > smallest


def _deal(splitters: np.ndarray):
    """Pack the runs with a shared anchor of each block by range. Runs equal to one of a smaller doc_id in the block are settled at once."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("anchors")))
            ids = batch.column("doc_id").to_numpy()
            for begin, end, data, offsets in text_blocks(batch.column("text")):
                runs, words = _anchored_runs(data, offsets), _eight_bytes(data)
                shared = pc.list_flatten(batch.column("anchors").slice(begin, end - begin)).to_numpy()
                wanted = np.isin(_anchor_hashes(words, runs[2]).astype(np.uint32).view(np.int32), shared)
                first, last, anchor, text = (x[wanted] for x in runs)
                if not len(first):
                    continue
                doc, size = ids[begin + text], last - first + PASSAGE_BYTES
                is_settled = _repeats_run(words, first, anchor, size, doc)
                settled = np.flatnonzero(is_settled)
                part = np.searchsorted(splitters, (words[anchor] >> np.uint64(1)).astype(np.int64), side="right")
                part[settled] = part[settled[0]] if len(settled) else 0
                order = np.lexsort((part, is_settled))
                heads = np.flatnonzero(np.append(True, (np.diff(part[order]) != 0) | (np.diff(is_settled[order].astype(int)) != 0)))
                packs, known, parts = [], [], []
                for rows in np.split(order, heads[1:]):
                    head = np.empty(len(rows), _HEADER)
                    head["doc"], head["start"] = doc[rows], first[rows] - offsets[text[rows]]
                    head["anchor"], head["size"] = anchor[rows] - first[rows], size[rows]
                    known.append(bool(is_settled[rows[0]]))
                    body = b"" if known[-1] else _gather(data, first[rows], size[rows]).tobytes()
                    columns = b"".join(head[name].tobytes() for name in _HEADER.names)  # columns compress better than records
                    packs.append(len(rows).to_bytes(8, "little") + pa.compress(columns + body, codec="zstd", asbytes=True)
                                 + (len(columns) + len(body)).to_bytes(8, "little"))
                    parts.append(int(part[rows[0]]))
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(known), pa.array(packs, pa.binary())],
                                                 names=["range", "settled", "runs"])

    return deal


def _unpack(pack: bytes) -> tuple[np.ndarray, np.ndarray]:
    rows = int.from_bytes(pack[:8], "little")
    raw = pa.decompress(pack[8:-8], int.from_bytes(pack[-8:], "little"), codec="zstd", asbytes=True)
    heads, at = np.empty(rows, _HEADER), 0
    for name in _HEADER.names:
        heads[name] = np.frombuffer(raw, _HEADER[name], rows, at)
        at += rows * _HEADER[name].itemsize
    return heads, np.frombuffer(raw, np.uint8, offset=at)


def repeated_strings(data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of runs with their bytes, the 50-byte strings that a smaller doc_id has too.

    Returns the runs that are repeated as a whole, then run and place of the strings in others.
    """
    size, doc = heads["size"].astype(np.int64), heads["doc"]
    begin = np.cumsum(size) - size
    words = _eight_bytes(data)
    anchor = begin + heads["anchor"].astype(np.int64)

    def refine(group: np.ndarray, key: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split groups by a key; keeps the members of those that still have two documents, and their new groups."""
        order = np.lexsort((key, group))
        new = np.append(True, (np.diff(group[order]) != 0) | (np.diff(key[order]) != 0))
        first = np.flatnonzero(new)
        lowest, highest = np.minimum.reduceat(docs[order], first), np.maximum.reduceat(docs[order], first)
        number = np.cumsum(new) - 1
        open_ = (lowest < highest)[number]
        return order[open_], number[open_]

    # Whole copies need no sorting: the run that they repeat has all their strings.
    repeats = _repeats_run(words, begin, anchor, size, doc)
    whole, runs = np.flatnonzero(repeats), np.flatnonzero(~repeats)
    group = np.zeros(len(runs), np.int64)
    for step in (0, 8):
        if len(runs):
            kept, group = refine(group, words[anchor[runs] + step], doc[runs])
            runs = runs[kept]
    count = size[runs] - PASSAGE_BYTES + 1
    run = np.repeat(runs, count)
    place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    group = np.repeat(group, count) * 64 + heads["anchor"][run].astype(np.int64) - place
    for step in (0, 8, 16, 24, 32, 40, PASSAGE_BYTES - 8):
        if not len(run):
            return whole, run, place
        kept, group = refine(group, words[begin[run] + place + step], doc[run])
        run, place = run[kept], place[kept]
    if not len(run):
        return whole, run, place
    first = np.flatnonzero(np.append(True, np.diff(group) != 0))
    lowest = np.repeat(np.minimum.reduceat(doc[run], first), np.diff(np.append(first, len(run))))
    later = doc[run] > lowest
    return whole, run[later], place[later]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered stretches of one range after another: doc_id, start, end. Rows arrive sorted by range."""
    def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                          names=["doc_id", "start", "end"])

    def finish(packs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        heads, data = (np.concatenate(x) for x in zip(*packs))
        whole, run, place = repeated_strings(data, heads)
        order = np.lexsort((place, run))
        run, place = run[order], place[order]
        turns = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(place) != 1))[:len(run)])
        lasts = np.append(turns[1:], len(run))[:len(turns)] - 1
        start, copied = heads["start"][run[turns]], heads[whole]
        return spans(np.append(heads["doc"][run[turns]], copied["doc"]), np.append(start + place[turns], copied["start"]),
                     np.append(start + place[lasts] + PASSAGE_BYTES, copied["start"] + copied["size"].astype(np.int32)))

    now, packs = None, []
    for batch in batches:
        for part, settled, pack in zip(*(batch.column(c).to_pylist() for c in ("range", "settled", "runs"))):
            heads, data = _unpack(pack)
            if settled:
                yield spans(heads["doc"], heads["start"], heads["start"] + heads["size"].astype(np.int32))
                continue
            if part != now and packs:
                yield finish(packs)
                packs = []
            now = part
            packs.append((heads, data))
    if packs:
        yield finish(packs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, counts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            covered = np.cumsum(change[:-1]) > 0
            kept.append(data[~covered].tobytes())
            removed.append(int(covered.sum()))
            counts.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(counts, pa.int64())], names=["doc_id", "kept", "n_removed", "n_spans"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    docs has doc_id and text, taken as UTF-8; a null text is empty. Returns one
    row per row: doc_id, kept (the remaining bytes), n_removed and n_spans
    (maximal removed stretches). All is judged on the input, not on what is left.
    Matches never cross documents. A row without doc_id loses nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.dropna()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_TEXT_BYTES))
    leading = np.sort(sampled(known, "doc_id", SAMPLE_DOCUMENTS).mapInArrow(_sample, "leading long").toPandas()["leading"].to_numpy())
    splitters = np.unique(leading[np.arange(1, ranges) * len(leading) // ranges]) if len(leading) else leading
    # Both joins take all texts by doc_id, so Spark shuffles them once.
    shared = texts.join(shared_anchors(texts, max(ANCHOR_PARTS, math.ceil(size / ANCHOR_TEXT_BYTES))), "doc_id", "left")
    dealt = shared.mapInArrow(_deal(splitters), "range int, settled boolean, runs binary")
    spans = dealt.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(_settle, "doc_id long, start int, end int")
    by_document = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(by_document, "doc_id", "left").mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")
