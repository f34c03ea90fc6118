"""Exploration: previews, company search, period lookup, load counts and period labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import label_quarter, label_year


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any n rows of a table (all rows when it has fewer); no order is implied."""
    return df.limit(n)


def like_pattern(term: str) -> str:
    """Substring pattern for a search term: '%' and '_' stay wildcards, everything else is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def name_matches(name: Column, term: str) -> Column:
    """Case-insensitive match of a search term anywhere in a name; null names never match.

    The term is passed as a value, never spliced into SQL text.
    """
    return name.ilike(like_pattern(term))


def search_facts(company_facts: DataFrame, term: str) -> DataFrame:
    """Facts of companies whose name contains the term (case-insensitive)."""
    return company_facts.where(name_matches(F.col("company_name"), term))


def row_counts(tables: dict[str, DataFrame], label: str = "source_file") -> DataFrame:
    """Rows per table and period (period read from the delivery label; null when unreadable)."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(label)
                       .groupBy(label_year(label).alias("year"), label_quarter(label).alias("quarter"))
                       .agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "year", "quarter", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_labels(tables: list[DataFrame], label: str = "source_file") -> DataFrame:
    """Every distinct delivery label with its period and the number of rows carrying it."""
    parts = [df.groupBy(label).agg(F.count(F.lit(1)).alias("n")) for df in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy(label).agg(F.sum("n").alias("n_rows"))
    return counts.select(F.col(label).alias("source_file"), label_year(label).alias("year"),
                         label_quarter(label).alias("quarter"), "n_rows")
