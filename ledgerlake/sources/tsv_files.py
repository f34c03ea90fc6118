"""Tab-separated data files on storage: lenient raw loads and header-driven scans.

``read_raw_tsv`` is the lenient positional load: quoting off (a double quote is an ordinary
character), every column a string, short and long rows tolerated, empty
fields null. ``read_header_tsv`` binds columns by the header with quoted
fields honoured, as a spreadsheet-style reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_raw_tsv(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Positional all-string load of tab-separated files, header skipped, quoting off."""
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(n_columns)])
    return (spark.read.schema(schema).option("sep", "\t").option("header", "true").option("quote", "\u0000")
                 .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_header_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Header-bound load with quoted fields honoured; every column read as text."""
    return (spark.read.option("sep", "\t").option("header", "true").option("quote", '"').option("escape", '"')
                 .option("inferSchema", "false").csv(path))
