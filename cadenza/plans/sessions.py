"""Jobs over the jam-session call log; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.storage import default_warehouse, reliable_checkpoint
from cadenza.operators import graph, history, quality, sessions, sketches
from cadenza.plans.ingestion import entry_history
from cadenza.plans.layers import Songbook
from cadenza.plans.tables import read_written, replace_table


def call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Calls, sessions, venues and first and last call per tune."""
    return Songbook(spark, root).call_counts


def resolve_called_titles(spark: SparkSession, root: str) -> DataFrame:
    """Typed titles of calls without a slug resolved to standards."""
    book = Songbook(spark, root)
    return sessions.resolve_called_titles(book.calls_where(F.col("slug").isNull()), book.table("standards"))


def session_setlists(spark: SparkSession, root: str) -> DataFrame:
    """Each session's set list in call order."""
    return sessions.session_setlists(Songbook(spark, root).session_calls_where())


def tune_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which tune follows which within sessions."""
    return sessions.tune_transitions(Songbook(spark, root).session_calls_where(F.col("slug").isNotNull()))


def rolling_calls(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls per tune with a trailing 28-day total."""
    return sessions.rolling_calls(Songbook(spark, root).slugged_calls)


def monthly_call_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly calls per tune and the change from the previous month."""
    return sessions.monthly_call_trend(Songbook(spark, root).slugged_calls)


def venue_repertoire(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: sessions, calls, repertoire breadth and favourite tune."""
    return sessions.venue_repertoire(Songbook(spark, root).calls)


def caller_repertoire(spark: SparkSession, root: str) -> DataFrame:
    """Per caller: calls, sessions, repertoire breadth and favourite tune."""
    return sessions.caller_repertoire(Songbook(spark, root).calls_where(F.col("caller").isNotNull()))


def key_preferences(spark: SparkSession, root: str) -> DataFrame:
    """The key each tune is most often called in."""
    return sessions.key_preferences(Songbook(spark, root).slugged_calls)


def late_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that arrived more than two hours after they were made."""
    return sessions.late_calls(Songbook(spark, root).calls_where(sessions.is_late()))


class CallTestsFailed(RuntimeError):
    """A test of the session calls fact failed; the table stays written."""


def fct_session_calls(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the session calls fact: one clean row per call with its tune; test its key."""
    wh = warehouse or default_warehouse(spark, root)
    replace_table(Songbook(spark, root).fct_session_calls, wh, "marts", "fct_session_calls")
    calls = read_written(spark, wh, "marts", "fct_session_calls")
    replace_table(quality.key_tests(calls, "fct_session_calls", "call_id"), wh, "marts", "fct_session_calls_tests")
    failed = read_written(spark, wh, "marts", "fct_session_calls_tests").filter(~F.col("passed"))
    if not failed.isEmpty():
        raise CallTestsFailed(", ".join(r["test"] for r in failed.select("test").collect()))
    return calls


def calls_with_canon_rank(spark: SparkSession, root: str) -> DataFrame:
    """The best canon rank of each call's tune at the moment of the call."""
    book = Songbook(spark, root)
    return history.canon_rank_at_call(book.fct_session_calls, reliable_checkpoint(entry_history(book)))


def practice_list(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per caller, the k tunes most called around them that they never called."""
    return sessions.practice_list(Songbook(spark, root).session_calls_where(), k)


def shared_caller_names(spark: SparkSession, root: str) -> DataFrame:
    """Caller names at several sessions at a time, and how many people that takes."""
    return sessions.shared_caller_names(Songbook(spark, root).table("session_calls"))


def duplicate_calls(spark: SparkSession, root: str) -> DataFrame:
    """Call events delivered more than once."""
    return sessions.duplicate_calls(Songbook(spark, root).table("session_calls"))


def tune_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Tunes ranked by PageRank in the graph of tune transitions."""
    book = Songbook(spark, root)
    return graph.tune_transition_rank(sessions.tune_transitions(book.session_calls_where(F.col("slug").isNotNull())))


def approx_heavy_hitter_tunes(spark: SparkSession, root: str) -> DataFrame:
    """Tunes taking at least one percent of a month's calls."""
    return sketches.heavy_hitter_tunes(Songbook(spark, root).slugged_calls)
