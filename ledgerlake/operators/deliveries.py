"""Deliveries of filings: filings delivered again in later periods, and late deliveries.

A filing (adsh) is delivered in the quarterly set of some period; it can be
delivered again in a later period, and it can arrive in a later quarter
than the one it was filed in. Both are found with grouped aggregations on
the submission table, which has one row per filing and delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import label_quarter, label_year


def _delivered(sub: DataFrame) -> DataFrame:
    return (sub.select("adsh", "cik", "name", "form", "filed", "source_file",
                       label_year("source_file").alias("year"), label_quarter("source_file").alias("quarter"))
               .where(F.col("year").isNotNull()))


def redelivered_filings(sub: DataFrame) -> DataFrame:
    """Filings delivered in more than one period: first and last period, periods and rows."""
    d = _delivered(sub).withColumn("_p", F.col("year") * 4 + F.col("quarter") - 1)
    g = d.groupBy("adsh").agg(F.min("_p").alias("_first"), F.max("_p").alias("_last"),
                              F.countDistinct("_p").alias("n_periods"), F.count(F.lit(1)).alias("n_rows"))
    return g.where(F.col("n_periods") > 1).select(
        "adsh", (F.floor(F.col("_first") / 4)).cast("int").alias("first_year"),
        (F.col("_first") % 4 + 1).cast("int").alias("first_quarter"),
        (F.floor(F.col("_last") / 4)).cast("int").alias("last_year"),
        (F.col("_last") % 4 + 1).cast("int").alias("last_quarter"), "n_periods", "n_rows")


def late_filings(sub: DataFrame) -> DataFrame:
    """Deliveries in a later quarter than the filing date's quarter, with the lag in quarters."""
    d = _delivered(sub)
    month = (F.col("filed") / 100).cast("long") % 100
    filed_year = (F.col("filed") / 10000).cast("long")
    ok = F.col("filed").between(10000101, 99991231) & month.between(1, 12)
    filed_q = ((month - 1) / 3).cast("int") + 1
    lag = (F.col("year") * 4 + F.col("quarter")) - (filed_year * 4 + filed_q)
    return (d.where(ok).withColumn("filed_year", filed_year.cast("int")).withColumn("filed_quarter", filed_q)
             .withColumn("lag_quarters", lag.cast("int")).where(F.col("lag_quarters") > 0)
             .select("adsh", "cik", "name", "form", "filed", "year", "quarter", "filed_year", "filed_quarter",
                     "lag_quarters"))
