"""Jam-session call log: what is called, where, in what key and in what order.

The log repeats some deliveries, so every query first keeps one row per
call_id (a shuffle on the evenly spread call id). Tune-level aggregations then
run with map-side partial aggregation, so the one tune that takes a tenth of
all calls is pre-counted in every task rather than gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import epoch_micros, music_key, title_key

LATE_AFTER_SECONDS = 2 * 3600

#: Calls that one task sorts and groups by session, which bounds its memory.
CALLS_PER_TASK = 200_000


def unique_calls(session_calls: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per call_id (repeat deliveries are identical copies).

    A row condition given as `where` is applied before the shuffle: copies are
    identical, so filtering first keeps the same calls and moves fewer rows,
    and the condition reaches the Parquet scan.
    """
    rows = session_calls if where is None else session_calls.filter(where)
    return rows.dropDuplicates(["call_id"])


def session_calls_once(session_calls: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per call, partitioned by session.

    Repeat deliveries are copies, so they share their session: removing them
    on (session_id, call_id) after one shuffle by session leaves the rows laid
    out for every per-session window and grouping that follows. A session is
    one evening of calls, so no partition is dominated by one session. A longer
    log gets more partitions, not larger ones.
    """
    rows = session_calls if where is None else session_calls.filter(where)
    n = max(session_calls.count() // CALLS_PER_TASK + 1, session_calls.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(n, "session_id").dropDuplicates(["session_id", "call_id"])


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Whether a call arrived more than `late_after_seconds` after it was made."""
    return epoch_micros(F.col("received_at")) - epoch_micros(F.col("called_at")) > F.lit(late_after_seconds * 1_000_000)


def call_counts(calls: DataFrame) -> DataFrame:
    """Calls, sessions, venues and first and last call per tune."""
    return (
        calls.filter(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.countDistinct("venue").alias("n_venues"),
            F.min("called_at").alias("first_called_at"),
            F.max("called_at").alias("last_called_at"),
        )
    )


def with_resolved_titles(calls: DataFrame, standards: DataFrame) -> DataFrame:
    """Add title_key, resolved_slug and resolution: the standard that a typed title means."""
    known = (
        standards.filter(F.col("slug").isNotNull())
        .select(title_key(F.col("title")).alias("title_key"), "slug")
        .filter(F.col("title_key").isNotNull())
        .distinct()
        .groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("n_candidates"), F.min("slug").alias("only_slug"))
    )
    resolution = (
        F.when(F.col("title_key").isNull(), "no_title")
        .when(F.col("n_candidates") == 1, "resolved")
        .when(F.col("n_candidates") > 1, "ambiguous")
        .otherwise("unknown")
    )
    keyed = calls.withColumn("title_key", title_key(F.col("called_title")))
    return (
        keyed.join(known, "title_key", "left")
        .withColumn("resolved_slug", F.when(F.col("n_candidates") == 1, F.col("only_slug")))
        .withColumn("resolution", resolution)
        .drop("n_candidates", "only_slug")
    )


def resolve_called_titles(calls: DataFrame, standards: DataFrame) -> DataFrame:
    """Match typed titles of calls without a slug to standards by title key."""
    unresolved = calls.filter(F.col("slug").isNull()).select("call_id", "called_title")
    return with_resolved_titles(unresolved, standards).select("call_id", "called_title", "title_key", "resolved_slug", "resolution")


def fct_session_calls(session_calls: DataFrame, standards: DataFrame, dim_standards: DataFrame) -> DataFrame:
    """One clean row per call, with its tune found from the typed title where the app gave none.

    Calls with and without a slug take separate ways, so only the few without one
    meet the table of titles. in_canon tells whether the tune is a known standard.
    """
    given = unique_calls(session_calls, F.col("slug").isNotNull()).withColumns(
        {"standard_slug": F.col("slug"), "resolution": F.lit("given")}
    )
    typed = with_resolved_titles(unique_calls(session_calls, F.col("slug").isNull()), standards).withColumn("standard_slug", F.col("resolved_slug"))
    columns = ["call_id", "session_id", "venue", "caller", "called_at", "standard_slug", "resolution", "music_key"]
    calls = given.select(*columns).unionByName(typed.select(*columns))
    canon = dim_standards.select(F.col("slug").alias("standard_slug"), F.lit(True).alias("known"))
    return calls.join(canon, "standard_slug", "left").select(
        *columns[:-1], F.coalesce("known", F.lit(False)).alias("in_canon"), music_key(F.col("music_key")).alias("music_key")
    )


def _top_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: most frequent value (ties to the smallest) and its count."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(value).alias("v"))).alias("t"))


def session_setlists(calls: DataFrame) -> DataFrame:
    """Each session's venue, start, call count and tunes in call order.

    A session is one evening, so gathering its calls into one array is bounded.
    """
    venue = _top_value(calls, "session_id", "venue").select("session_id", F.col("t.v").alias("venue"))
    per = calls.groupBy("session_id").agg(
        F.min("called_at").alias("session_start"),
        F.count(F.lit(1)).alias("n_calls"),
        F.array_sort(
            F.collect_list(F.when(F.col("slug").isNotNull(), F.struct("called_at", "call_id", "slug")))
        ).alias("ordered"),
    )
    return per.join(venue, "session_id").select(
        "session_id", "venue", "session_start", "n_calls", F.transform("ordered", lambda s: s["slug"]).alias("tunes")
    )


def transitions(calls: DataFrame) -> DataFrame:
    """Consecutive (from_slug, to_slug) pairs within each session."""
    w = Window.partitionBy("session_id").orderBy("called_at", "call_id")
    return (
        calls.filter(F.col("slug").isNotNull())
        .select("session_id", F.col("slug").alias("from_slug"), F.lead("slug").over(w).alias("to_slug"))
        .filter(F.col("to_slug").isNotNull())
    )


def tune_transitions(calls: DataFrame) -> DataFrame:
    """How often each tune follows each other tune, and in how many sessions."""
    return transitions(calls).groupBy("from_slug", "to_slug").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("session_id").alias("n_sessions")
    )


def rolling_calls(calls: DataFrame, days: int = 28) -> DataFrame:
    """Daily calls per tune and the trailing `days`-day total."""
    daily = (
        calls.filter(F.col("slug").isNotNull())
        .groupBy("slug", F.to_date("called_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )
    w = Window.partitionBy("slug").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select("slug", "day", "n_calls", F.sum("n_calls").over(w).alias("calls_28d"))


def monthly_call_trend(calls: DataFrame) -> DataFrame:
    """Monthly calls per tune and the change from the previous calendar month."""
    monthly = (
        calls.filter(F.col("slug").isNotNull())
        .groupBy("slug", F.trunc("called_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )
    w = Window.partitionBy("slug").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_n = F.lag("n_calls").over(w)
    prev_calls = F.when(prev_month == F.add_months("month", -1), prev_n).otherwise(F.lit(0))
    return monthly.select("slug", "month", "n_calls", prev_calls.alias("prev_calls")).withColumn(
        "change", F.col("n_calls") - F.col("prev_calls")
    )


def venue_repertoire(calls: DataFrame) -> DataFrame:
    """Per venue: sessions, calls, distinct tunes and the favourite tune's share."""
    per = calls.groupBy("venue").agg(
        F.countDistinct("session_id").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_calls"),
        F.countDistinct("slug").alias("n_tunes"),
        F.count("slug").alias("n_slugged"),
    )
    top = _top_value(calls.filter(F.col("slug").isNotNull()), "venue", "slug").select(
        "venue", F.col("t.v").alias("top_slug"), (-F.col("t.neg")).alias("top_n")
    )
    return per.join(top, "venue", "left").select(
        "venue",
        "n_sessions",
        "n_calls",
        "n_tunes",
        "top_slug",
        F.try_divide(F.col("top_n").cast("double"), F.col("n_slugged")).alias("top_share"),
    )


def caller_repertoire(calls: DataFrame) -> DataFrame:
    """Per caller: calls, sessions, distinct tunes and the favourite tune's share.

    Callers are very unevenly active; every count here is a partial
    aggregation, so the busiest caller is pre-counted in each task.
    """
    named = calls.filter(F.col("caller").isNotNull())
    per = named.groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.countDistinct("slug").alias("n_tunes"),
        F.count("slug").alias("n_slugged"),
    )
    top = _top_value(named.filter(F.col("slug").isNotNull()), "caller", "slug").select(
        "caller", F.col("t.v").alias("top_slug"), (-F.col("t.neg")).alias("top_n")
    )
    return per.join(top, "caller", "left").select(
        "caller",
        "n_calls",
        "n_sessions",
        "n_tunes",
        "top_slug",
        F.try_divide(F.col("top_n").cast("double"), F.col("n_slugged")).alias("top_share"),
    )


def key_preferences(calls: DataFrame) -> DataFrame:
    """The key each tune is most often called in, and its share of keyed calls."""
    keyed = calls.filter(F.col("slug").isNotNull()).select("slug", music_key(F.col("music_key")).alias("key")).filter(
        F.col("key").isNotNull()
    )
    top = _top_value(keyed, "slug", "key")
    totals = keyed.groupBy("slug").agg(F.count(F.lit(1)).alias("n_keyed_calls"))
    return totals.join(top, "slug").select(
        "slug",
        "n_keyed_calls",
        F.col("t.v").alias("top_key"),
        ((-F.col("t.neg")) / F.col("n_keyed_calls")).alias("top_share"),
    )


def delay_seconds(called_at, received_at):
    """Whole seconds from call to arrival, rounded down."""
    return F.floor((epoch_micros(received_at) - epoch_micros(called_at)) / F.lit(1_000_000)).cast("bigint")


def late_calls(calls: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Calls that arrived more than two hours after they were made."""
    return calls.filter(is_late(late_after_seconds)).select(
        "call_id",
        "slug",
        "venue",
        "called_at",
        "received_at",
        delay_seconds(F.col("called_at"), F.col("received_at")).alias("delay_seconds"),
    )


def next_tunes(transitions: DataFrame, k: int = 5) -> DataFrame:
    """The k likeliest tunes after each tune, from counts of tune_transitions.

    share is among all moves to another tune. A tune's followers are at most as
    many as there are tunes, so one window per tune stays small.
    """
    moves = transitions.filter(F.col("from_slug") != F.col("to_slug"))
    tune = Window.partitionBy("from_slug")
    position = F.row_number().over(tune.orderBy(F.col("n_transitions").desc(), "to_slug"))
    return (
        moves.select("from_slug", position.cast("int").alias("position"), "to_slug", "n_transitions", F.sum("n_transitions").over(tune).alias("total"))
        .filter(F.col("position") <= k)
        .select("from_slug", "position", "to_slug", "n_transitions", (F.col("n_transitions") / F.col("total")).alias("share"))
    )


def practice_list(calls: DataFrame, k: int = 10) -> DataFrame:
    """Tunes often called at the sessions a caller attends that they never called themselves.

    Each session's tunes are counted before they meet its callers, so a call is
    not repeated for every caller; a session is one evening, which bounds both.
    """
    named = calls.filter(F.col("caller").isNotNull())
    attended = named.select("session_id", "caller").distinct()
    played = calls.filter(F.col("slug").isNotNull()).groupBy("session_id", "slug").agg(F.count(F.lit(1)).alias("n"))
    own = named.filter(F.col("slug").isNotNull()).select("caller", "slug").distinct()
    heard = attended.join(played, "session_id").groupBy("caller", "slug").agg(
        F.sum("n").alias("n_calls"), F.count(F.lit(1)).alias("n_sessions")
    )
    position = F.row_number().over(Window.partitionBy("caller").orderBy(F.col("n_calls").desc(), "slug"))
    return (
        heard.join(own, ["caller", "slug"], "left_anti")
        .withColumn("position", position.cast("int"))
        .filter(F.col("position") <= k)
        .select("caller", "position", "slug", "n_calls", "n_sessions")
    )


def shared_caller_names(session_calls: DataFrame) -> DataFrame:
    """Sessions of each caller name that overlap in time, and how many people that takes.

    A caller is at a session from their first to their last call. Arrivals and
    departures are counted in order of time: an arrival clashes with everyone who
    is there already, so no pair of sessions is ever built. The count is carried
    from day to day, and a busy name's days are counted apart from each other.
    """
    stays = session_calls.filter(F.col("caller").isNotNull()).groupBy("caller", "session_id").agg(
        F.min("called_at").alias("first"), F.max("called_at").alias("last")
    )
    # An arrival at the moment of a departure comes first: both are there at that moment.
    moves = stays.select(
        "caller",
        F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("step")))).alias("m"),
    ).select("caller", "m.at", "m.step", F.to_date("m.at").alias("day"))
    days = moves.groupBy("caller", "day").agg(F.sum("step").alias("change"))
    before = F.sum("change").over(Window.partitionBy("caller").orderBy("day")) - F.col("change")
    in_day = Window.partitionBy("caller", "day").orderBy("at", F.col("step").desc()).rowsBetween(Window.unboundedPreceding, 0)
    there = moves.withColumn("moved", F.sum("step").over(in_day)).join(days.select("caller", "day", before.alias("before")), ["caller", "day"])
    arrivals = there.filter("step = 1").withColumn("present", F.col("before") + F.col("moved"))
    return arrivals.groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum(F.col("present") - 1).alias("n_clashes"), F.max("present").alias("min_people")
    )


def duplicate_calls(session_calls: DataFrame) -> DataFrame:
    """call_ids delivered more than once, with their delivery count."""
    return (
        session_calls.groupBy("call_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
        .filter(F.col("n_deliveries") > 1)
    )
