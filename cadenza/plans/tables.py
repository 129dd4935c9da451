"""Written tables: a namespace per layer, full refresh by switching folders.

A table is a Parquet folder `<warehouse>/<namespace>/<name>`. Replacing it
writes the new rows once, to a staging folder of this run, so a job that fails
leaves the stored table untouched. Then the folders are switched: the former
table moves to `<warehouse>/_replaced`, where it stays until someone clears it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadenza.functions.storage import hadoop_move, hadoop_path_exists


def table_location(warehouse: str, namespace: str, name: str) -> str:
    """Folder of table `name` in `namespace` of the warehouse."""
    return f"{warehouse.rstrip('/')}/{namespace}/{name}"


def ensure_table(spark: SparkSession, warehouse: str, namespace: str, name: str, schema: StructType) -> str:
    """Create an empty table with `schema` if it does not exist yet."""
    path = table_location(warehouse, namespace, name)
    if not hadoop_path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return path


def has_table(spark: SparkSession, warehouse: str, namespace: str, name: str) -> bool:
    """Whether table `name` was written before."""
    return hadoop_path_exists(spark, table_location(warehouse, namespace, name))


def read_written(spark: SparkSession, warehouse: str, namespace: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table back, with `schema` when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_location(warehouse, namespace, name))


def replace_table(df: DataFrame, warehouse: str, namespace: str, name: str) -> str:
    """Replace a table in full with `df`; empty input empties it."""
    spark = df.sparkSession
    path = table_location(warehouse, namespace, name)
    version = f"{namespace}-{name}-{uuid.uuid4().hex[:12]}"
    staging, replaced = (f"{warehouse.rstrip('/')}/{folder}/{version}" for folder in ("_staging", "_replaced"))
    df.write.parquet(staging)
    stored = hadoop_path_exists(spark, path)
    if stored:
        hadoop_move(spark, path, replaced)
    try:
        hadoop_move(spark, staging, path)
    except Exception:
        if stored:
            hadoop_move(spark, replaced, path)
        raise
    spark.catalog.refreshByPath(path)
    return path


def register_tables(spark: SparkSession, warehouse: str, namespace: str, names: list[str], database: str) -> None:
    """Expose written tables in the session catalog as `<database>.<name>`.

    Creates the database if missing and a view over each table's folder, so SQL
    users can query the layer by name; a view always shows the newest refresh.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        path = table_location(warehouse, namespace, name)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
