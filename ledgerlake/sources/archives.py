"""Unpacking quarterly ZIP archives into archive lines.

Each archive is read as one binary value (Spark's ``binaryFile`` source) and
unpacked on the executors by ``mapInPandas``: every member becomes lines
(split at line feeds, carriage returns kept, invalid UTF-8 replaced by the
replacement character) with their position in the member. Archives are
independent, so the work spreads over as many tasks as there are archives;
lines are emitted in bounded batches so a large member never has to be held
as rows all at once. ZIP is not splittable, so one archive is one task and
is limited to Spark's 2 GB binary value size.

The output has the shape of the archive-line table the ingest jobs read:
``archive``, ``member``, ``line_no`` (0 is the header) and ``line``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])
BATCH_ROWS = 50_000


def _member_lines(data: bytes) -> Iterator[tuple[str, int, str]]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            number, line = -1, "\n"
            with io.TextIOWrapper(zf.open(info), "utf-8", errors="replace", newline="\n") as text:
                for number, line in enumerate(text):
                    yield info.filename, number, line.removesuffix("\n")
            if line.endswith("\n"):  # what follows the last line feed is a line too, as is an empty member
                yield info.filename, number + 1, ""


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            rows = []
            for member, i, line in _member_lines(content):
                rows.append((archive, member, i, line))
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=LINES_SCHEMA.fieldNames())
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=LINES_SCHEMA.fieldNames())


def archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of all members of ZIP archives given as rows (archive, content)."""
    return archives.select("archive", "content").mapInPandas(_unpack, LINES_SCHEMA)


def unpack_archives(spark: SparkSession, root: str, pattern: str = "*.zip") -> DataFrame:
    """Archive lines of every ZIP below ``root``; ``archive`` is the path relative to ``root``."""
    root_path = urlparse(root).path.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(root))
    return archive_lines(files.select(F.substring_index("path", root_path, -1).alias("archive"), "content"))
