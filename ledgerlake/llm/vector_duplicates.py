"""Near-duplicate vectors by an epsilon grid order join.

Two vectors are near duplicates when the cosine between them reaches a threshold.
At length one they are then closer than a distance epsilon. Vectors are sorted by
the cells of a grid of width epsilon over their leading principal directions, and
the sequence is cut into blocks. Starting with whole sequences, pairs of intervals
are split further and further; a pair whose bounding boxes are farther apart than
epsilon is left out. The blocks that remain are compared exactly.

Equal vectors are compared as one, and a pair of blocks yields a row for each vector
at most, however many links it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linking import Tables, connected_components
from ledgerlake.llm.samples import sampled
from ledgerlake.tables import run_folder

MIN_COSINE = 0.93
#: Vectors in a block, about. A pair of blocks is compared in one task.
BLOCK_VECTORS = 1024
#: Leading principal directions whose grid cells sort the vectors and whose boxes tell blocks apart.
DIRECTIONS = 8
#: Vectors from which the directions are found. They only decide how well blocks can be told apart, not what is linked.
SAMPLE_VECTORS = 5000
#: Intervals into which one is split in each round.
SPLIT = 8
_GROUP = ["label", "width"]


def usable(vector: str) -> Column:
    """Whether an array has components, none of them null or not finite, and not all of them zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~odd, F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of one length, as float64."""
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """The directions along which a bounded sample of vectors (node, vector) varies most, as columns."""
    rows = [np.array(r.vector) for r in sampled(vectors, "node", SAMPLE_VECTORS).select("vector").collect()]
    width = max((len(r) for r in rows), default=1)
    unit = np.array([np.pad(r / np.linalg.norm(r), (0, width - len(r))) for r in rows]).reshape(-1, width)
    return np.linalg.eigh(unit.T @ unit - len(rows) * np.outer(unit.mean(0), unit.mean(0)) if len(rows) else np.eye(width))[1][:, ::-1][:, :DIRECTIONS]


def _placed(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """vectors with spot, their coordinates at length one along the directions.

    A vector longer or shorter than the directions uses the components both have,
    which never makes a distance larger.
    """
    def place(batches):
        for batch in batches:
            spots = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                both = min(len(x), len(directions))
                spots.append(x[:both] / np.linalg.norm(x) @ directions[:both])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spots, pa.list_(pa.float64()))], names=[*batch.schema.names, "spot"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(place, f"{kinds}, spot array<double>")


def near_blocks(vectors: DataFrame, epsilon: float, tables: Tables) -> DataFrame:
    """Pairs (label, width, a, b), a <= b, of blocks that may hold vectors within epsilon of each other.

    vectors has label, width, block and spot; blocks are numbered in the order of the sequence.
    """
    n = range(len(vectors.first().spot))
    box = lambda rows, low, high: rows.groupBy(*_GROUP, "block").agg(F.array(*[F.min(low[i]) for i in n]).alias("low"), F.array(*[F.max(high[i]) for i in n]).alias("high"))
    levels = [tables.store(box(vectors, F.col("spot"), F.col("spot")))]
    while levels[-1].where("block > 0").count():
        wider = levels[-1].withColumn("block", F.expr(f"block div {SPLIT}"))
        levels.append(tables.store(box(wider, F.col("low"), F.col("high"))))
    # Along each direction the gap is what one box lies above the other.
    gap = lambda i: F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i])
    distance = sum(F.pow(gap(i), 2) for i in n)
    pairs = levels.pop().select(*_GROUP, F.col("block").alias("a"), F.col("block").alias("b"))
    while levels:
        boxes = levels.pop()
        inner = lambda x: boxes.select(*_GROUP, F.expr(f"block div {SPLIT}").alias(x), F.col("block").alias(f"inner_{x}"),
                                       F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}"))
        split = pairs.join(inner("a"), [*_GROUP, "a"]).join(inner("b"), [*_GROUP, "b"])
        pairs = tables.store(split.where((F.col("inner_a") <= F.col("inner_b")) & (distance <= epsilon ** 2 + 1e-9))
                             .select(*_GROUP, F.col("inner_a").alias("a"), F.col("inner_b").alias("b")))
    return pairs


def _connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    group = np.arange(len(linked))
    while True:
        least = np.where(linked, group, len(group)).min(1, initial=len(group))
        best = group.copy()
        np.minimum.at(best, group, np.minimum(least, group))
        while (best[best] != best).any():
            best = best[best]
        if (best[group] == group).all():
            return group
        group = best[group]


def _compare(min_cosine: float):
    """A function that finds the links between the two blocks of a pair, or within its only one."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        unit = _matrix(rows.column("vector"))
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        nodes, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
        linked = unit @ unit.T >= min_cosine
        if rows.column("a")[0] != rows.column("b")[0]:
            linked &= block[:, None] != block  # pairs within a block are found with that block alone
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(1))
        linked = linked[np.ix_(some, some)]
        return pa.table({"node": nodes[some], "n_links": linked @ copies[some], "root": nodes[some][_connected(linked)]})
    return compare


def link_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of vectors (vec_id, label, vector): vec_id, n_links, component_id.

    Vectors are linked when they have one label, equally many components and a
    cosine of min_cosine or more. n_links counts the other rows linked directly,
    component_id is the smallest vec_id reachable over links, the row's own
    included. Rows with a null label, and vectors that are null, zero, or hold null or
    infinite components or NaN, are linked with nothing.
    """
    spark = vectors.sparkSession
    tables = Tables(run_folder(spark, "vector_duplicates"))
    rows = tables.store(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "vector")
                        .withColumn("vector", F.when(usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.col("vector"))))
    distinct = tables.store(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                            .withColumn("width", F.size("vector")))
    blocks = max(1, distinct.count() // BLOCK_VECTORS)
    epsilon = (2 - 2 * min_cosine) ** 0.5
    placed = _placed(distinct, principal_directions(distinct))
    cells = [F.floor(F.get("spot", F.lit(i)) / epsilon) for i in range(DIRECTIONS)]
    in_order = placed.repartitionByRange(blocks, *_GROUP, *cells, "node").withColumn("block", F.spark_partition_id())
    in_order = tables.store(in_order)
    links = distinct.select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("root")).limit(0)
    if not in_order.isEmpty():
        pairs = near_blocks(in_order, epsilon, tables)
        sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
        compared = sides.join(in_order.drop("spot"), [*_GROUP, "block"]).groupBy(*_GROUP, "a", "b")
        links = tables.store(compared.applyInArrow(_compare(min_cosine), "node long, n_links long, root long"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), tables)
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = distinct.join(counted, "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
