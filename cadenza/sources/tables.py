"""Schemas of the landed inputs and raw tables, and readers that enforce them.

Every read goes through a declared schema, so a job never depends on schema
inference and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(spec: str) -> StructType:
    """StructType from 'name type, ...' with the simple types above and
    array<type>; usable before any Spark session exists."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        type_name = type_name.lower()
        if type_name.startswith("array<"):
            dtype: DataType = ArrayType(_TYPES[type_name[len("array<") : -1]])
        else:
            dtype = _TYPES[type_name]
        fields.append(StructField(name, dtype))
    return StructType(fields)


# Column layout of each table, in stored order.
SCHEMAS: dict[str, StructType] = {
    "catalog_sites": schema(
        "catalog_id STRING, base_url STRING, site_name STRING"
    ),
    "responses": schema(
        "url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ"
    ),
    "search_responses": schema(
        "query STRING, status INT, payload STRING, fetched_at TIMESTAMP_NTZ"
    ),
    "standards": schema(
        "rank INT, title STRING, slug STRING, composer STRING, lyricist STRING, "
        "year INT, original_source STRING, detail_url STRING, "
        "scraped_at TIMESTAMP_NTZ, catalog_id STRING"
    ),
    "recordings": schema(
        "standard_slug STRING, spotify_track_id STRING, track_name STRING, "
        "artist_name STRING, artist_id STRING, album_name STRING, "
        "album_release_date STRING, duration_ms INT, ingested_at TIMESTAMP_NTZ"
    ),
    "match_labels": schema(
        "label_id BIGINT, standard_slug STRING, spotify_track_id STRING, "
        "is_match BOOLEAN, labeler STRING, labeled_at TIMESTAMP_NTZ"
    ),
    "artist_attributes": schema(
        "artist_id STRING, primary_instrument STRING"
    ),
    "session_calls": schema(
        "call_id BIGINT, session_id BIGINT, venue STRING, "
        "called_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, slug STRING, "
        "called_title STRING, music_key STRING, caller STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed HTTP fetches (url, status, body, fetched_at) from Parquet or JSON files."""
    return spark.read.schema(SCHEMAS["responses"]).format(fmt).load(path)
