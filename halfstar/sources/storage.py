"""Where jobs keep their outputs, and how they cut long lineages.

Outputs live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so every executor can read them and they survive the loss of any machine. The
folder is read from the session and never chosen here.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of ``job`` for the tables in ``data_dir``.

    The folder is stable so that a rerun resumes a stream or reuses a snapshot.
    It includes the package version, so a new version never resumes from state
    or outputs written by an older one.
    """
    from halfstar import __version__

    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/halfstar-{__version__}/{digest}/{job}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the entries of ``path``, sorted."""
    hpath, fs = _fs_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(n.removeprefix(prefix) for n in names if n.startswith(prefix))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's reliable checkpoint folder and cut its
    lineage: one pass over the data, and later plans start from the saved rows."""
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a fresh Parquet table under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/halfstar-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give row-heavy work at least one partition per core.

    A large table already scans into many more splits than there are cores, and
    is returned as it is. A table stored in a few large row groups scans into a
    few tasks; it is repartitioned so hashing and parsing use every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def gathered(df: DataFrame) -> DataFrame:
    """At most one partition per core, without a shuffle.

    For steps that leave up to a row per level in each partition, such as sums per movie:
    with a partition per piece of input, what they shuffle would grow with both the ratings
    and the catalog.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
