"""Column expressions: cleaning, title keys, names, eras, dates and keys."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cadenza.functions.text import (
    blank_to_null,
    credit_names,
    decade_of,
    era_of,
    music_key,
    parse_release_date,
    recording_key,
    strip_ws,
    title_key_parts,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_blank(spark):
    values = ["  a b ", " \tx ", "   ", "", None, "\u001fy\u001c"]
    assert one_col(spark, values, strip_ws) == ["a b", "x", "", "", None, "y"]
    assert one_col(spark, values, blank_to_null) == ["a b", "x", None, None, None, "y"]


def test_title_key_drops_version_notes(spark):
    names = [
        "Amber Road - Remastered 1999",
        "Amber Road (Live)",
        "Amber Road (Take 2)",
        "Amber Road - Mono Version",
        "AMBER ROAD",
        "  Ámber Róad  ",
        "Salt & Rain",
        "Salt and Rain [Live at the Vanguard] (Remastered)",
        "My Amber Road Party",
        "Amber Road (Lively)",
        "!!!",
        None,
    ]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    key, live, remaster = title_key_parts(F.col("v"))
    rows = df.select(key.alias("k"), live.alias("l"), remaster.alias("r")).collect()
    got = [(r.k, r.l, r.r) for r in rows]
    assert got == [
        ("amberroad", False, True),
        ("amberroad", True, False),
        ("amberroad", False, False),
        ("amberroad", False, False),
        ("amberroad", False, False),
        ("amberroad", False, False),
        ("saltandrain", False, False),
        ("saltandrain", True, True),
        ("myamberroadparty", False, False),
        ("amberroadlively", False, False),
        (None, False, False),
        (None, False, False),
    ]


def test_credit_names_keep_suffixes(spark):
    got = one_col(
        spark,
        ["Ada, Bo", "Vemar Giro, Jr., Bo", "Difen Brimar, Sr.", " Ada ,  , Bo", None, ""],
        credit_names,
    )
    assert got == [["Ada", "Bo"], ["Vemar Giro, Jr.", "Bo"], ["Difen Brimar, Sr."], ["Ada", "Bo"], None, []]


def test_eras_and_decades(spark):
    years = [1929, 1930, 1944, 1945, 1959, 1960, 1969, 1970, 1989, 1990, 2024, None]
    assert one_col(spark, years, era_of, "int") == [
        "early", "swing", "swing", "bop", "bop", "post-bop", "post-bop", "fusion", "fusion",
        "contemporary", "contemporary", None,
    ]
    assert one_col(spark, [1959, 1960, 2001, None], decade_of, "int") == [1950, 1960, 2000, None]


def test_release_dates(spark):
    values = ["1959", "1959-08", "1959-08-17", " 1960-02-29 ", "1959-02-29", "0000", "0000-01-01",
              "1959-13", "1959-02-30", "59", "", "1959/08/17", "１９５９", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    d, p = parse_release_date(F.col("v"))
    got = [(r.d, r.p) for r in df.select(d.alias("d"), p.alias("p")).collect()]
    assert got == [
        (dt.date(1959, 1, 1), "year"),
        (dt.date(1959, 8, 1), "month"),
        (dt.date(1959, 8, 17), "day"),
        (dt.date(1960, 2, 29), "day"),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_music_key(spark):
    assert one_col(spark, ["bb", "Bb ", " eb", "", "  ", None, "F#m"], music_key) == [
        "Bb", "Bb", "Eb", None, None, None, "F#m"
    ]


def test_recording_key_is_md5_of_slug_and_track(spark):
    df = spark.createDataFrame([("dala", "abc"), ("café", "x")], "s string, t string")
    got = [r[0] for r in df.select(recording_key(F.col("s"), F.col("t"))).collect()]
    assert got == [hashlib.md5(f"{s}:{t}".encode()).hexdigest() for s, t in [("dala", "abc"), ("café", "x")]]
