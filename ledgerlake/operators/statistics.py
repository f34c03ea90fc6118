"""Summary statistics of numeric columns: count, mean, sample std, min, quartiles, max.

Moments come from one grouped aggregation with partial aggregates. Exact
quartiles use the value at position q*(count-1) of the sorted values,
interpolated linearly between neighbours. They are selected, not sorted for: a
mergeable quantile sketch gives a narrow range that holds the values at the
wanted positions, values below it are only counted, and those within it, a
few in 100,000 and repeats, are counted one by one. Approximate quartiles come
from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch misses a position by at most one in so many values.
SKETCH_ACCURACY = 100_000
QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One (column_name, v) row per non-null value, v as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull())


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def _frame(df: DataFrame, columns: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "_ord int, column_name string")


def quartiles(values: DataFrame, moments: DataFrame) -> DataFrame:
    """column_name, p25, p50, p75 of (column_name, v) rows, exactly; moments has the count of each column."""
    margin = 2 / SKETCH_ACCURACY
    # The k-th value, counted from 0, and the one after it; a sketch is asked for shares of the count.
    n = F.col("count")
    wanted = moments.select("column_name", "count", F.posexplode(F.array(*[F.lit(q) * (n - 1) for q in QUARTILES])).alias("quartile", "position"))
    wanted = wanted.withColumn("k", F.floor("position"))
    sketched = values.groupBy("column_name").agg(F.percentile_approx("v", [x for q in QUARTILES for x in (max(0.0, q - margin), min(1.0, q + margin))], SKETCH_ACCURACY).alias("around"))
    ranges = wanted.join(sketched, "column_name").select(
        "column_name", "quartile", "position", "k", F.get("around", 2 * F.col("quartile")).alias("low"), F.get("around", 2 * F.col("quartile") + 1).alias("high"))
    # Null stands for all values below the range and NaN, which sorts last, for those above it. A wanted value may be the nearest of them.
    place = F.when(F.col("v") < F.col("low"), F.lit(None)).when(F.col("v") > F.col("high"), F.lit(float("nan"))).otherwise(F.col("v"))
    key = ["column_name", "quartile", "position", "k"]
    counted = values.join(F.broadcast(ranges), "column_name").groupBy(*key, place.alias("v")).agg(
        F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    through = F.sum("n").over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("v")))
    at = lambda k: F.max(F.when((k >= F.col("through") - F.col("n")) & (k < F.col("through")), F.when(F.col("v").isNull(), F.col("most")).otherwise(F.col("least"))))
    found = counted.withColumn("through", through).groupBy(*key).agg(at(F.col("k")).alias("low"), at(F.col("k") + 1).alias("next"))
    share = F.col("position") - F.col("k")
    value = F.when(share == 0, F.col("low")).otherwise(F.col("low") + share * (F.col("next") - F.col("low")))
    return found.groupBy("column_name").agg(*[F.max(F.when(F.col("quartile") == i, value)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))])


def describe_exact(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact summary, one row per column; every statistic is null for a column with no values."""
    values = long_values(df, columns)
    moments = _moments(values)
    out = _frame(df, columns).join(moments, "column_name", "left").join(quartiles(values, moments), "column_name", "left")
    return (out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
               .orderBy("_ord").select(*SUMMARY_COLUMNS))


def describe_approx(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Summary with quartiles from quantile sketches (rank error at most count/accuracy)."""
    values = long_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"))
    stats = stats.select("column_name", "count", "mean", "std", "min",
                         F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
    out = _frame(df, columns).join(stats, "column_name", "left")
    return (out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
               .orderBy("_ord").select(*SUMMARY_COLUMNS))
