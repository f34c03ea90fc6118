"""Period labels: turning delivery labels, archive names and store keys into (year, quarter).

Deliveries are labelled in several spellings of the same period: ``2023q4``,
``2023Q4``, ``2023_4`` and ``2023/q4``. A label is four digits, an optional
``_`` or ``/``, an optional ``q`` or ``Q`` and one digit 1-4, and nothing else.
Anything else has no period (null year and quarter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole text; Java's $ would also match before a final newline.
LABEL_PATTERN = r"\A([0-9]{4})[_/]?[qQ]?([1-4])\z"
ARCHIVE_PATTERN = r"([0-9]{4})_Q([1-4])\.zip\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_year(label: str | Column) -> Column:
    c = _col(label)
    return F.when(c.rlike(LABEL_PATTERN), F.regexp_extract(c, LABEL_PATTERN, 1).cast("int"))


def label_quarter(label: str | Column) -> Column:
    c = _col(label)
    return F.when(c.rlike(LABEL_PATTERN), F.regexp_extract(c, LABEL_PATTERN, 2).cast("int"))


def with_period(df, label: str = "source_file", year: str = "year", quarter: str = "quarter"):
    """Add integer year and quarter columns read from a delivery label column."""
    return df.withColumn(year, label_year(label)).withColumn(quarter, label_quarter(label))


def label_spellings(year: int, quarter: int) -> list[str]:
    """Every label that reads as the given period, for filters that reach the file scan."""
    return [f"{year}{sep}{q}{quarter}" for sep in ("", "_", "/") for q in ("", "q", "Q")]


def period_filter(label: str | Column, year: int, quarter: int) -> Column:
    """A predicate on the raw label that Spark can push into a Parquet scan."""
    return _col(label).isin(label_spellings(year, quarter))


def archive_year(archive: str | Column) -> Column:
    """Year of an archive whose name ends in YYYY_Qn.zip."""
    c = _col(archive)
    return F.when(c.rlike(ARCHIVE_PATTERN), F.regexp_extract(c, ARCHIVE_PATTERN, 1).cast("int"))


def archive_quarter(archive: str | Column) -> Column:
    c = _col(archive)
    return F.when(c.rlike(ARCHIVE_PATTERN), F.regexp_extract(c, ARCHIVE_PATTERN, 2).cast("int"))


def archive_label(archive: str | Column) -> Column:
    """Delivery label 'YYYYqN' of an archive named ...YYYY_Qn.zip."""
    return F.concat(archive_year(archive).cast("string"), F.lit("q"), archive_quarter(archive).cast("string"))
