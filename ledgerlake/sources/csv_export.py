"""CSV export of a result: header line, no index column, timestamped name.

Fields holding a comma, double quote, carriage return or line feed are quoted,
inner quotes doubled; nulls and empty texts are empty fields; text keeps its
case, blanks and Unicode. Every task writes its own part file, each starting
with the header, below one folder whose name carries the export time, so an
export of any size is written in parallel and never passes through one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_name(prefix: str, at: _dt.datetime | None = None) -> str:
    """'<prefix>_YYYYMMDD_HHMMSS.csv' for the export time (UTC)."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return f"{prefix}_{at.strftime('%Y%m%d_%H%M%S')}.csv"


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: integers plainly, decimals in plain notation with their full scale."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, folder: str, prefix: str) -> str:
    """Write df as CSV below ``folder/<prefix>_<time>.csv/``; returns that path."""
    path = f"{folder.rstrip('/')}/{export_name(prefix)}"
    writer = as_text(df).write.mode("errorifexists")
    for k, v in _WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every field as text; empty fields are null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema)
    for k, v in _READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
