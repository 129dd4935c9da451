"""Pages that a crawler saved as plain files, with a manifest of their URLs.

A crawl folder holds `manifest.parquet`, with one row per fetch (url, status,
fetched_at and the name of the file with the body), and the files below `pages/`.
Names are relative to that folder. Files are read by Spark's binary file source, in
parallel, and only their bytes count: nothing is decoded. Spark passes over empty
files, so names that it does not find are looked up on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.storage import qualified_path
from cadenza.sources.tables import SCHEMAS, schema, table_path

#: File partitions that one task reads: Spark puts only about 30 small files in each, and every task reports to the driver.
PARTITIONS_PER_TASK = 32

MANIFEST_SCHEMA = schema("url STRING, status INT, fetched_at TIMESTAMP_NTZ, file STRING")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The fetches of a crawl folder: url, status, fetched_at, file (NULL without a body)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(root, "manifest"))


def _empty_ones(folder: str) -> Callable:
    """Keep the names of files that exist and are empty."""
    address = quote(folder, safe="/:")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(address)
        for batch in batches:
            names = batch.column("file").to_pylist()
            found = store.get_file_info([f"{base}/{name}" for name in names])
            empty = [name for name, info in zip(names, found) if info.type == FileType.File and info.size == 0]
            yield pa.RecordBatch.from_arrays([pa.array(empty, pa.string())], names=["file"])

    return run


def page_files(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The saved files of a crawl folder: file, content. Content is loaded only where it is used.

    Empty files are found if the manifest names them.
    """
    folder = qualified_path(spark, f"{root.rstrip('/')}/pages")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    n = max(files.rdd.getNumPartitions() // PARTITIONS_PER_TASK, spark.sparkContext.defaultParallelism)
    files = files.coalesce(n).select(F.expr(f"substring(path, {len(folder) + 2})").alias("file"), "content")
    unseen = manifest.filter(F.col("file").isNotNull()).select("file").distinct().join(files.select("file"), "file", "left_anti")
    return files.unionByName(unseen.mapInArrow(_empty_ones(folder), "file string").withColumn("content", F.lit(b"")))


def responses_from_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Landed responses from a manifest and its files.

    An entry without a file name has a NULL body; one whose file is missing gives
    no row (see unmatched_files). A file may be named by several entries.
    """
    columns = [F.col(c) for c in SCHEMAS["responses"].names]
    named = manifest.filter(F.col("file").isNotNull()).join(files.withColumnRenamed("content", "body"), "file")
    bare = manifest.filter(F.col("file").isNull()).withColumn("body", F.lit(None).cast("binary"))
    return named.select(*columns).unionByName(bare.select(*columns))


def unmatched_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest entries whose file is missing and files that no entry names: problem, file, url."""
    names = files.select("file")
    missing = manifest.filter(F.col("file").isNotNull()).join(names, "file", "left_anti")
    unnamed = names.join(manifest.select("file"), "file", "left_anti")
    return missing.select(F.lit("missing_file").alias("problem"), "file", "url").unionByName(
        unnamed.select(F.lit("unnamed_file").alias("problem"), "file", F.lit(None).cast("string").alias("url"))
    )
