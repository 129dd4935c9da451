"""Layers of the song-catalogue model over one folder of tables.

`Songbook(spark, root)` reads the landed and raw tables of `root` with their
declared schemas and exposes the derived layers (staging, matching, star,
session calls) as lazily built DataFrames, so each job declares only what it
needs and Catalyst plans the whole chain at once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import fetch, matching, sessions, staging, star
from cadenza.sources.tables import read_table


class Songbook:
    """Raw tables of one folder and the layers derived from them.

    `tables` stands in for tables of the folder, such as freshly ingested ones.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        """Input table `name` of the folder, read with its declared schema."""
        return self.tables[name] if name in self.tables else read_table(self.spark, self.root, name)

    @cached_property
    def latest_responses(self) -> DataFrame:
        return fetch.latest_responses(self.table("responses"))

    @cached_property
    def staged_standards(self) -> DataFrame:
        return staging.stage_standards(self.table("standards"))

    @cached_property
    def staged_recordings(self) -> DataFrame:
        return staging.stage_recordings(self.table("recordings"))

    @cached_property
    def dim_standards(self) -> DataFrame:
        return star.dim_standards(self.staged_standards)

    @cached_property
    def judged(self) -> DataFrame:
        """Staged candidates with title keys, flags and verdicts."""
        return matching.judge_candidates(self.staged_recordings, self.dim_standards)

    @cached_property
    def deduped(self) -> DataFrame:
        """Distinct recordings (the fact's rows) with release dates."""
        return matching.dedupe_versions(self.judged)

    @cached_property
    def fct_recordings(self) -> DataFrame:
        return star.fct_recordings(self.deduped)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.deduped)

    @cached_property
    def dim_artists(self) -> DataFrame:
        return star.dim_artists(self.staged_recordings, self.deduped, self.table("artist_attributes"))

    @cached_property
    def calls(self) -> DataFrame:
        """Session calls with repeat deliveries removed."""
        return sessions.unique_calls(self.table("session_calls"))

    @cached_property
    def fct_session_calls(self) -> DataFrame:
        return sessions.fct_session_calls(self.table("session_calls"), self.table("standards"), self.dim_standards)

    def calls_where(self, condition: Column) -> DataFrame:
        """Session calls meeting `condition`, repeat deliveries removed after filtering."""
        return sessions.unique_calls(self.table("session_calls"), condition)

    def session_calls_where(self, condition: Column | None = None) -> DataFrame:
        """Session calls meeting `condition`, once each, partitioned by session."""
        return sessions.session_calls_once(self.table("session_calls"), condition)

    @cached_property
    def slugged_calls(self) -> DataFrame:
        """Session calls resolved to a tune, repeat deliveries removed."""
        return self.calls_where(F.col("slug").isNotNull())

    @cached_property
    def call_counts(self) -> DataFrame:
        return sessions.call_counts(self.slugged_calls)
