"""Reading the delivered tables and choosing where job outputs go.

Jobs read Parquet tables named ``<name>.parquet`` from a data folder given as
an argument. Outputs go to a folder of their own under the shared location the
session names: ``spark.checkpoint.dir`` when set (the cluster's shared folder),
otherwise the SQL warehouse folder. Unless it is given a folder of its own, each
job run writes below a fresh one, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one delivered table; selecting columns here lets Spark prune the scan."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session writes job outputs and scratch tables to."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """output_dir itself when given, so that a rerun replaces what it wrote; else a new folder below the shared root."""
    if output_dir:
        return output_dir.rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ledgerlake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Compressed bytes that a task reads from files or a shuffle, about, in small_tasks.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            if name in before:
                spark.conf.set(name, before[name])
            else:
                spark.conf.unset(name)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside get more and smaller tasks; the session's own settings return afterwards.

    Spark sizes tasks by compressed bytes. Filing data compresses to a tenth or
    less, so a task of the default size needs gigabytes of memory to sort its rows.
    """
    return _settings(spark, SMALL_TASKS)


def little_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside take less disk; the session's own settings return afterwards.

    The shuffle files of a job go when it ends, not when Spark next collects
    garbage, and tables are compressed more.
    """
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.compression.codec": "zstd"})


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replaced: DataFrame | None = None) -> None:
    """Write df as the Parquet table at path, partitioned; nothing else stays in the table.

    With replaced, only the partitions it lists are rewritten, and others stay as
    they are. It holds some or all of the partition columns, and every partition
    of df has to be among those it lists. A listed partition that gets no rows
    ends up empty, so no row survives that the new input does not yield. Writing
    the same rows again changes nothing, so a rerun after a failure is safe.

    Rows are first rebalanced by the partition columns, so each partition is
    written by few tasks (few files) and adaptive execution splits a partition
    holding a large share of the rows into pieces that fit in a small task.
    """
    spark = df.sparkSession
    df = df.hint("rebalance", *partition_cols)
    if replaced is None or not path_exists(spark, path):
        with small_tasks(spark):
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)
        return
    written = Observation()
    partition = F.struct(*partition_cols)
    df = df.observe(written, F.collect_set(partition).alias("partitions"))
    with small_tasks(spark):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
    filled = {tuple(x) for x in written.get["partitions"]}
    same = reduce(and_, (F.col(f"stored.{c}").eqNullSafe(F.col(f"replaced.{c}")) for c in replaced.columns))
    stored = spark.read.schema(df.schema).parquet(path).select(*partition_cols).distinct()
    rest = T.StructType([f for f in df.schema if f.name not in partition_cols])
    for left in stored.alias("stored").join(replaced.alias("replaced"), same, "left_semi").collect():
        if tuple(left) not in filled:
            names = (f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in left.asDict().items())
            spark.createDataFrame([], rest).write.mode("overwrite").parquet("/".join([path, *names]))


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table with its declared schema (partition columns keep their types)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
