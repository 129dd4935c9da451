"""Landed HTTP fetches: pick the final fetch per URL, classify it and decode it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import epoch_micros


#: The host of a URL, also where the rest of it is malformed.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)"


def outcome_of(status: Column) -> Column:
    """'transport_error' (no status), 'http_error' (400 and above) or 'ok'."""
    return F.when(status.isNull(), "transport_error").when(status >= 400, "http_error").otherwise("ok")


def decode_body(body: Column) -> Column:
    """Body bytes as text: UTF-8 when the bytes are valid UTF-8, else ISO-8859-1.

    A charset named inside the page is ignored on purpose: pages often lie.
    """
    return F.coalesce(F.try_validate_utf8(body.cast("string")), F.decode(body, "ISO-8859-1"))


def latest_by(df: DataFrame, key: str, value: str, extra: list[str] | None = None) -> DataFrame:
    """Final fetch per `key`: greatest fetched_at, then status 200, then the
    smaller `value` in byte order with NULL last. Adds n_fetches.

    Written as a min over a struct, which Spark aggregates partially before the
    shuffle, so a key fetched very often costs no more than any other key.
    """
    extra = extra or []
    order = F.struct(
        (-epoch_micros(F.col("fetched_at"))).alias("neg_ts"),
        F.when(F.col("status") == 200, 0).otherwise(1).alias("not_200"),
        F.col(value).isNull().alias("value_null"),
        F.col(value).alias("v"),
        F.col("status").alias("status"),
        F.col("fetched_at").alias("fetched_at"),
        *[F.col(c).alias(c) for c in extra],
    )
    best = df.groupBy(key).agg(F.min(order).alias("b"), F.count(F.lit(1)).alias("n_fetches"))
    return best.select(
        key,
        F.col("b.status").alias("status"),
        F.col("b.v").alias(value),
        F.col("b.fetched_at").alias("fetched_at"),
        *[F.col(f"b.{c}").alias(c) for c in extra],
        "n_fetches",
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per URL: its final fetch, outcome, decoded html and fetch count."""
    best = latest_by(responses.select("url", "status", "body", "fetched_at"), "url", "body")
    outcome = outcome_of(F.col("status"))
    return best.select(
        "url",
        "status",
        outcome.alias("outcome"),
        F.when((outcome == "ok") & F.col("body").isNotNull(), decode_body(F.col("body"))).alias("html"),
        "fetched_at",
        "n_fetches",
    )


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """url, outcome and fetched_at of the final fetch per URL, as latest_responses has them.

    Page bodies stay unread: they only decide between failed fetches of one URL
    at the same moment. URLs where such fetches differ in outcome are looked up
    first, and bodies are read for those alone, if there are any.
    """
    at, good, outcome = epoch_micros(F.col("fetched_at")), F.col("status") == 200, outcome_of(F.col("status"))
    last = F.struct(at.alias("at"), F.coalesce(good, F.lit(False)).alias("good"), outcome.alias("outcome"), "fetched_at")
    first = F.struct((-at).alias("at"), F.when(good, 0).otherwise(1).alias("bad"), outcome.alias("outcome"))
    found = responses.groupBy("url").agg(F.max(last).alias("last"), F.min(first)["outcome"].alias("other"))
    clear = F.col("last.outcome") == F.col("other")
    tied = found.filter(~clear).select("url")
    decided = found.filter(clear).select("url", "last.outcome", "last.fetched_at")
    if tied.isEmpty():
        return decided
    return decided.unionByName(latest_responses(responses.join(tied, "url", "left_semi")).select("url", "outcome", "fetched_at"))


def fetch_health(responses: DataFrame) -> DataFrame:
    """Fetches per lower-cased host and outcome, repeats included."""
    return (
        responses.select(
            F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"),
            outcome_of(F.col("status")).alias("outcome"),
            "url",
            "fetched_at",
        )
        .groupBy("host", "outcome")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.countDistinct("url").alias("n_urls"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def attach_responses(requests: DataFrame, latest: DataFrame, columns: tuple[str, ...] = ("outcome", "html")) -> DataFrame:
    """Pair each requested URL with its final fetch.

    Adds `columns` of latest_responses; outcome is 'ok', 'http_error',
    'transport_error', or 'not_landed' when the URL was never fetched.
    """
    fetched = latest.select("url", *columns)
    return requests.join(fetched, "url", "left").withColumn("outcome", F.coalesce("outcome", F.lit("not_landed")))
