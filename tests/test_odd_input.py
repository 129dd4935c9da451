"""Malformed pages and payloads, made up for the test, beside good ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cadenza.operators.sketches import approx_distinct_artists


def test_distinct_artists_within_five_percent(spark):
    recordings = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "recordings.parquet"))
    exact = recordings.groupBy("standard_slug").agg(F.countDistinct("artist_id").alias("n"))
    both = approx_distinct_artists(recordings).join(exact, "standard_slug")
    assert both.where(F.abs(F.col("est_artists") - F.col("n")) > 0.05 * F.col("n")).count() == 0
