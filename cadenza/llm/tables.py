"""Small helpers that the corpus operators share: scratch tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.storage import scratch_path

#: Stands for a missing document id where ids are ordered: it comes after every real one.
NO_ID = (1 << 63) - 1


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it from there.

    What follows starts from the files, so a lost executor costs no more than
    its own tasks, and the content cannot change between two uses.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """Tells apart rows that share a doc_id; with the id it finds a row again."""
    return F.xxhash64(text)


def order_id(doc_id: str | Column = "doc_id") -> Column:
    """The document id, or the largest number for rows that have none."""
    return F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(NO_ID)).cast("long")
