"""Group similar items whose candidates share buckets, without comparing all pairs of a bucket.

A bucket may hold a large part of all items. Each item is first compared with a
few others of its buckets; whatever proves similar becomes one component and
needs no further comparison among itself. Members outside a bucket's largest
component then become hubs, which are compared with all members of other
components, until every pair of a bucket is either connected or compared. All
steps are joins and aggregations over written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Others that an item meets in each of the first rounds. They settle most groups, with pairs in proportion to the items.
PARTNERS = (4, 16)
#: Hubs that a bucket gets in the round after those; each later round has eight times as many, so that rounds stay few.
HUBS = 64


class Tables:
    """Writes intermediate results below one folder and reads them back, which also cuts their lineage."""

    def __init__(self, folder: str):
        self.folder, self.written = folder, 0

    def store(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:04d}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, tables: Tables) -> DataFrame:
    """node and component (the smallest node reachable) for all nodes of links (a, b).

    Alternates two steps: link the larger neighbours of a node, then its smaller
    ones, to the smallest of them. It ends when every node has one link, to the
    smallest node of its component.
    """
    edges = tables.store(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .where("high <> low").distinct())
    while True:
        ends = edges.select("high", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("low", F.lit(0), F.lit(1)))
        roles = ends.groupBy("high").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.where("up > 1 or up = 1 and down = 1").isEmpty():
            break
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = tables.store(both.join(lowest, "node").where("other > node")
                             .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = tables.store(small.union(lowest).distinct())
    return tables.store(edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                        .union(edges.select("low", "low").distinct()))


def group_similar(members: DataFrame, compare: Callable[[DataFrame], DataFrame], confirm: Callable[[DataFrame], DataFrame],
                  tables: Tables, min_size_ratio: float = 0.0) -> DataFrame:
    """Components (node, component) of the graph of similar items that share a bucket; items without a link are absent.

    members has bucket, node and size, all numbers. Items of which one is smaller
    than min_size_ratio times the other are never similar. compare takes distinct
    pairs (a, b) and returns those worth confirming, with a likeness; it should be
    cheap. confirm takes pairs and returns the similar ones. In the first rounds
    an item is confirmed against its likeliest partner only; later ones confirm
    every pair that compare leaves.
    """
    shared = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = tables.store(members.distinct().join(shared.select("bucket"), "bucket"))
    links, components, round_ = None, None, 0
    while True:
        known = members.withColumn("component", F.col("node"))
        if components is not None:
            known = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Another member speaks for its component in every round.
        sizes = known.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", F.lit(round_))).alias("first"))
        largest = sizes.groupBy("bucket").agg(F.max_by(F.struct("component", "first"), F.struct("n", "component")).alias("main"),
                                              F.count("*").alias("parts")).where("parts > 1")
        members = tables.store(known.join(largest.select("bucket", F.col("main.component").alias("main"), "main.first"), "bucket"))
        if members.isEmpty():
            return components if components is not None else members.select("node", "component")
        outside = members.where("component <> main")
        if round_ < len(PARTNERS):
            # An item is in few buckets. Those who share several choose the same partners, which joins them sooner.
            choice = F.sort_array(F.collect_set(F.struct(F.xxhash64("first", F.lit(round_)).alias("turn"), "first")))
            met = outside.groupBy(F.col("node").alias("a")).agg(F.slice(choice, 1, PARTNERS[round_]).alias("met"))
            asked = compare(met.select("a", F.explode("met.first").alias("b"))).groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
            members = members.select("bucket", "node", "size")
        else:
            place = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
            hubs = outside.select("bucket", F.col("node").alias("hub"), F.col("component").alias("hub_component"),
                                  F.col("size").alias("hub_size"), place.alias("place"))
            hubs = tables.store(hubs.where(F.col("place") <= HUBS * 8 ** (round_ - len(PARTNERS))).drop("place"))
            near = F.least("size", "hub_size") >= min_size_ratio * F.greatest("size", "hub_size")
            met = members.join(hubs, "bucket").where(near & (F.col("component") != F.col("hub_component")))
            asked = compare(met.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()).select("a", "b")
            members = members.select("bucket", "node", "size").join(
                hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
        round_ += 1
        asked = tables.store(asked)
        if asked.isEmpty():
            continue
        found = tables.store(confirm(asked))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links, tables)
