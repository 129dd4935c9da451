"""Where jobs keep checkpoints, scratch tables and their written tables.

Checkpoints and scratch data go under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never under a machine-local temporary folder, so a
lost executor never takes needed state with it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (spark.checkpoint.dir)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/cadenza-{purpose}-{uuid.uuid4().hex[:12]}"


def default_warehouse(spark: SparkSession, root: str) -> str:
    """Default folder of written tables for inputs read from `root`.

    It lives in the session's warehouse (spark.sql.warehouse.dir) and is
    keyed by the input folder, so two input folders never share tables.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}/cadenza-{tag}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme, as Spark's readers report it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).makeQualified(p).toString()


def hadoop_move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder through Hadoop's file system API; parents of `target` are made."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    files = old.getFileSystem(conf)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")
