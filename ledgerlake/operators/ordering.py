"""Positions of rows within groups, computed without gathering a group in one task.

A window ``row_number() over (partition by g order by o)`` sends each group to a
single task, which fails when one group holds a large share of the rows. This
operator instead range-partitions the rows by (g, o) so that a large group is
spread over many partitions, sorts each partition, records each row's place
in its partition, and derives the position in the group from per-partition
row counts (one small row per partition and group). The sorted rows are
written to a scratch table first, so that every later step reads the same
order even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART, _SEQ = "_part", "_seq"


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str,
                         scratch_path: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in its group, in ``order_cols`` order.

    Ties in ``order_cols`` are numbered in an arbitrary but fixed order.
    Null group values form groups like other values.
    """
    spark = df.sparkSession
    if order_cols:
        # The tie-breaker spreads rows with equal keys (a hot value) over several
        # range partitions instead of one.
        tie = F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())
        keys = list(group_cols) + list(order_cols) + ["_tie"]
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        arranged = df.withColumn("_tie", tie).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    else:
        # Any order will do: the input partitions already spread a large group,
        # so rows are only brought together by group inside each partition.
        arranged = df.sortWithinPartitions(*group_cols).withColumn("_tie", F.lit(0))
    (arranged.withColumn(_PART, F.spark_partition_id())
             .withColumn(_SEQ, F.monotonically_increasing_id())
             .write.mode("overwrite").parquet(scratch_path))
    staged = spark.read.parquet(scratch_path)
    blocks = staged.groupBy(_PART, *group_cols).agg(F.min(_SEQ).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    renamed = blocks.select(F.col(_PART).alias("_b_part"), *[F.col(c).alias(f"_b_{c}") for c in group_cols],
                            "_first", "_before")
    cond = F.col(_PART) == F.col("_b_part")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    out = staged.join(renamed, cond)
    return (out.withColumn(out_col, F.col("_before") + (F.col(_SEQ) - F.col("_first")))
               .drop(_PART, _SEQ, "_tie", "_b_part", "_first", "_before", *[f"_b_{c}" for c in group_cols]))
