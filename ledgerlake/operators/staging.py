"""Staging of the typed number and presentation tables for the statement facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import label_quarter, label_year

# Defaults the staged number table puts in place of missing values.
MISSING_VALUE_DEFAULT = -1
MISSING_FOOTNOTE_DEFAULT = "nan"

STAGED_NUM_COLUMNS = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg",
                      "value", "footnote", "source_file"]
STAGED_PRE_COLUMNS = ["adsh", "report", "line", "stmt", "tag", "version", "plabel", "source_file"]


def stage_num(num: DataFrame, value_default=MISSING_VALUE_DEFAULT,
              footnote_default: str = MISSING_FOOTNOTE_DEFAULT) -> DataFrame:
    """Numbers with a missing value set to a default (-1) and a missing footnote to 'nan'.

    Every other column passes through unchanged; repeated rows are kept.
    """
    return num.select(
        "adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg",
        F.coalesce(F.col("value"), F.lit(value_default).cast("decimal(38,10)")).alias("value"),
        F.coalesce(F.col("footnote"), F.lit(footnote_default)).alias("footnote"),
        "source_file",
    )


def stage_pre(pre: DataFrame) -> DataFrame:
    """Presentation lines reduced to the columns the facts need."""
    return pre.select(*STAGED_PRE_COLUMNS)


PERIOD_KEY = "_period_key"


def with_period_key(df: DataFrame, label: str = "source_file") -> DataFrame:
    """Add year, quarter and a non-null join key for the period.

    The key is year*10+quarter, or -1 when the label has no period, so rows
    whose periods are both unreadable still join with one another through a
    plain equi-join.
    """
    y, q = label_year(label), label_quarter(label)
    return (df.withColumn("year", y).withColumn("quarter", q)
              .withColumn(PERIOD_KEY, F.coalesce(F.col("year") * 10 + F.col("quarter"), F.lit(-1))))


def period_key_of(year: str = "year", quarter: str = "quarter"):
    return F.coalesce(F.col(year) * 10 + F.col(quarter), F.lit(-1))
