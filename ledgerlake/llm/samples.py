"""A bounded sample of a table, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About that many rows of df, chosen by a hash of their key; all of a table that has no more.

    The same rows come out at every run, on any number of partitions.
    """
    there = df.count()
    if there <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(rows / there * (1 << 30)))
