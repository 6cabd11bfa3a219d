"""Versioned tables: each write makes a new folder ``version=<label>`` with its own success
marker. Readers see only versions whose write has completed; older ones stay readable."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.sources.storage import folder_names, write_complete


def new_version() -> str:
    """A sortable version label: UTC time to the nanosecond."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return time.strftime("%Y%m%d%H%M%S", time.gmtime(seconds)) + f"{rest:09d}"


def append_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return its label; nothing is
    removed."""
    version = new_version()
    df.write.partitionBy(*partition_by).parquet(f"{path}/version={version}")
    return version


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Labels of the versions that were written to the end, oldest first."""
    return [v for v in folder_names(spark, path, "version=") if write_complete(spark, f"{path}/version={v}")]


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def read_all_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all complete versions together, for tables whose versions each add rows.
    Columns that the table is partitioned by belong to ``schema`` too."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/version={v}" for v in versions]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest micro-batch folder ``batch=<id>`` under ``path``: the
    result tables of complete-mode streams hold one full result per batch."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == F.lit(newest)).drop("batch")


def newest_version(spark: SparkSession, path: str) -> DataFrame:
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    return read_version(spark, path, versions[-1])
