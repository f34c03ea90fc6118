"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products. Rows are kept in buckets of one label and similar
length, the longest first, each with its coordinates in sorted lists. A row of a
bucket can only reach a wanted score if each of its coordinates lies in a range
that follows from the anchor's. The ranges are looked up for the few coordinates
in which the anchor is largest, and rows in all of them are scored exactly. The wanted
score rises while better rows are found. Anchors and rows are dealt out in blocks,
so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.linking import Tables
from ledgerlake.tables import run_folder

#: Vector components are multiplied by this and rounded down, so that scores are whole numbers and rank alike everywhere.
SCALE = 256
ROWS_PER_TASK = 8192
ANCHORS_PER_TASK = 4096
BUCKET_ROWS = 1024
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
_ALL_SCORES = (-(2**62), 2**62)


def scaled(vector: str) -> Column:
    """Components as whole numbers; null if there are none or one of them is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~odd, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class Bucket:
    """Rows of one label and similar length, with a sorted list for each coordinate asked for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.longest = ids, vectors, lengths.max()
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.least, self.most = self.directions.min(0), self.directions.max(0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def in_range(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Rows whose direction has this coordinate between low and high."""
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        order, values = self.lists[coordinate]
        return order[np.searchsorted(values, low):np.searchsorted(values, high, side="right")]

    def candidates(self, anchors: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Groups of anchors with the rows that may reach their wanted scores; anchors without any are left out."""
        cosine = np.where(wanted > 0, wanted / np.maximum(lengths * self.longest, 1e-300), -1.0) - 1e-9
        alive = np.flatnonzero(cosine <= 1)
        focus = np.argsort(-np.abs(anchors[alive]), axis=1)[:, :FOCUS]
        own = np.take_along_axis(anchors[alive], focus, 1) / np.maximum(lengths[alive], 1e-300)[:, None]
        cosine = cosine[alive, None]
        middle, reach = own * cosine, np.sqrt(np.maximum(0, (1 - own**2) * (1 - cosine**2))) + 1e-9
        low = np.where((cosine <= 0) | (own <= -cosine), -1.1, middle - reach)
        high = np.where((cosine <= 0) | (own >= cosine), 1.1, middle + reach)
        narrow = ((low > self.least[focus]) | (high < self.most[focus])).any(1)
        if not narrow.all():
            yield alive[~narrow], np.arange(len(self.ids))
        for i in np.flatnonzero(narrow):
            rows = self.in_range(focus[i, 0], low[i, 0], high[i, 0])
            for k in range(1, focus.shape[1]):
                rows = np.intersect1d(rows, self.in_range(focus[i, k], low[i, k], high[i, k]), assume_unique=True)
            if len(rows):
                yield alive[i:i + 1], rows


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[tuple[str, Bucket]]:
    """Cut rows into buckets of one label; those with the longest vectors come first."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.lexsort((ids, -lengths, labels))
    ends = np.append(np.flatnonzero(labels[order][1:] != labels[order][:-1]) + 1, len(order))
    made = []
    for start, end in zip(np.append(0, ends[:-1]), ends):
        for at in range(start, end, BUCKET_ROWS):
            rows = order[at:min(end, at + BUCKET_ROWS)]
            made.append((labels[rows[0]], Bucket(ids[rows], vectors[rows], lengths[rows])))
    return sorted(made, key=lambda x: -x[1].longest)


def _best(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the k best rows of a block in each score window of each anchor."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        widths = np.array([len(x) for x in anchors.column("vector")]), np.array([len(x) for x in rows.column("vector")])
        for width in np.intersect1d(*widths):
            some, others = (t.filter(pa.array(w == width)) for t, w in zip((anchors, rows), widths))
            queries, names = _matrix(some.column("vector")), some.column("anchor_id").to_numpy()
            labels = np.array(some.column("label").to_pylist())
            lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
            windows = [[(w["low"], w["high"]) for w in x] for x in some.column("windows").to_pylist()]
            best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(w) for w in windows]
            wanted, most = (np.array([f(x[i] for x in w) for w in windows], np.int64) for i, f in enumerate((min, max)))
            for label, bucket in buckets(others.column("vec_id").to_numpy(), np.array(others.column("label").to_pylist()), _matrix(others.column("vector"))):
                asked = np.flatnonzero((labels == label) == same_label)
                for group, candidates in bucket.candidates(queries[asked], lengths[asked], wanted[asked]):
                    group = asked[group]
                    scores, ids = _products(queries[group], bucket.vectors[candidates]), bucket.ids[candidates]
                    fit = (scores >= wanted[group, None]) & (scores <= most[group, None]) & (ids != names[group, None])
                    for i in np.flatnonzero(fit.any(1)):
                        anchor, new = group[i], fit[i]
                        for w, (low, high) in enumerate(windows[anchor]):
                            inside = new & (scores[i] >= low) & (scores[i] <= high)
                            if inside.any():
                                score, who = (np.concatenate(x) for x in zip(best[anchor][w], (scores[i][inside], ids[inside])))
                                first = np.lexsort((who, -score))[:k]
                                best[anchor][w] = score[first], who[first]
                        wanted[anchor] = min(s[-1] if len(s) == k else low for (s, _), (low, _) in zip(best[anchor], windows[anchor]))
            found += [(names[a], high, s, i) for a in range(len(names)) for (_, high), (score, who) in zip(windows[a], best[a])
                      for s, i in zip(score.tolist(), who.tolist())]
        columns = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "high", "score", "vec_id"])
    return search


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best rows in each score window of each anchor: anchor_id, high, score, vec_id, place (from 1).

    anchors has anchor_id, label, vector and windows, an array of structs of low
    and high, both included; rows has vec_id, label, vector and part, its block. Only
    rows of the anchor's own label count, or only those of other labels. A window is
    named by its high end. Equal scores rank by vec_id, and a row is no partner of itself.
    """
    parts = rows.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]
    blocks = anchors.count() // ANCHORS_PER_TASK + 1
    asked = anchors.withColumns({"block": F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)), "part": F.explode(F.sequence(F.lit(0), F.lit(parts)))})
    if same_label:
        asked = asked.join(rows.select("label", "part").distinct(), ["label", "part"], "left_semi")
    dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides may come from one table
    found = asked.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInArrow(
        _best(same_label, k), "anchor_id long, high long, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for the anchors among vectors (vec_id, label, vector).

    An anchor's positives are the other rows of its label with the highest
    scores. The negatives of each positive are the best rows of other labels that
    score no higher than it and reach least_percent of its score; rank counts
    them from 1. Equal scores go by vec_id. is_anchor is a condition on the columns
    of vectors. Rows with a null vec_id or label, and vectors that are null or empty or
    hold null or infinite components or NaN, take no part. Only vectors of equally many
    components are compared, and scores have to fit in 64 bits.
    """
    tables = Tables(run_folder(vectors.sparkSession, "hard_negatives"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled("vector").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    rows = tables.store(rows)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    rows = tables.store(rows.repartitionByRange(rows.count() // ROWS_PER_TASK + 1, "label", length, "vec_id").withColumn("part", F.spark_partition_id()))
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    rows = rows.drop("is_anchor")
    windows = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    everywhere = anchors.withColumn("windows", F.array(windows(*map(F.lit, _ALL_SCORES))))
    positive = tables.store(best_in_windows(everywhere, rows, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    share = least_percent * F.col("positive_score")
    low = (share + F.pmod(-share, F.lit(100))) / 100  # rounded up to a whole number
    below = positive.groupBy("anchor_id").agg(F.collect_set(windows(low, F.col("positive_score"))).alias("windows"))
    negative = best_in_windows(anchors.join(below, "anchor_id"), rows, False, negatives)
    return positive.join(negative.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
