"""Column expressions for cleaning text, keys, names, eras and dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python round trip.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's (?U)\s plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and U+00A0 included)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_to_null(col: Column) -> Column:
    """Strip white space and turn an empty result into NULL."""
    return F.nullif(strip_ws(col), F.lit(""))


def _fold_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, built by a rule.

    Every code point of the Latin-1 Supplement, Latin Extended-A and -B and
    Latin Extended Additional blocks whose canonical decomposition starts with
    an ASCII letter maps to that letter; the rest are left alone.
    """
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def fold_accents(col: Column) -> Column:
    """Replace accented Latin letters by their base letters."""
    return F.translate(col, _FOLD_FROM, _FOLD_TO)


# Words that mark a trailing part of a track name as a version note.
VERSION_WORDS = r"live|remaster|remastered|mono|stereo|take|version"

# One trailing part: ' - ' plus text, or a (...) or [...] group, holding a version word.
_PART = (
    rf"(?: - (?:(?! - ).)*?\b(?:{VERSION_WORDS})\b(?:(?! - ).)*"
    rf"|\s*\([^()]*\b(?:{VERSION_WORDS})\b[^()]*\)"
    rf"|\s*\[[^\[\]]*\b(?:{VERSION_WORDS})\b[^\[\]]*\])"
)
_TRAILING_PARTS = rf"(?:{_PART}\s*)+$"


def title_key_parts(name: Column) -> tuple[Column, Column, Column]:
    """Title key of a song or track name, and the live and remaster flags.

    The name is lower-cased; trailing ' - ...', '(...)' or '[...]' parts that
    hold a version word are dropped; accents are folded; '&' becomes 'and';
    only a-z and 0-9 are kept. An empty key is NULL.
    """
    low = strip_ws(F.lower(name))
    dropped = F.regexp_extract(low, f"({_TRAILING_PARTS})", 1)
    base = F.regexp_replace(low, _TRAILING_PARTS, "")
    folded = F.regexp_replace(F.replace(fold_accents(base), F.lit("&"), F.lit("and")), "[^a-z0-9]", "")
    key = F.nullif(folded, F.lit(""))
    is_live = F.coalesce(dropped.rlike(r"\blive\b"), F.lit(False))
    is_remaster = F.coalesce(dropped.rlike(r"\bremaster(?:ed)?\b"), F.lit(False))
    return key, is_live, is_remaster


def title_key(name: Column) -> Column:
    """Title key only; see title_key_parts."""
    return title_key_parts(name)[0]


# Eras of jazz by year, as (label, first year) in order; an unknown year has no era.
ERAS = [
    ("early", None),
    ("swing", 1930),
    ("bop", 1945),
    ("post-bop", 1960),
    ("fusion", 1970),
    ("contemporary", 1990),
]


def era_of(year: Column) -> Column:
    """Era label of a year: early < 1930 <= swing < 1945 <= bop < 1960 <= post-bop
    < 1970 <= fusion < 1990 <= contemporary."""
    expr = F.when(year < 1930, "early")
    for label, start in ERAS[1:]:
        nxt = next((s for _, s in ERAS if s is not None and s > start), None)
        cond = (year >= start) if nxt is None else ((year >= start) & (year < nxt))
        expr = expr.when(cond, label)
    return expr


def decade_of(year: Column) -> Column:
    """Year rounded down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")


def credit_names(credit: Column) -> Column:
    """Split a credit string on ', ' into trimmed, non-empty names.

    A piece that is exactly 'Jr.' or 'Sr.' stays with the name before it.
    """
    pieces = F.split(credit, r", (?!(?:Jr|Sr)\.(?:, |$))")
    return F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != "")


def parse_release_date(text: Column) -> tuple[Column, Column]:
    """Date and precision of a 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd' string.

    Year 0000, impossible months or days, and every other form give NULL.
    """
    t = strip_ws(text)
    is_year = t.rlike(r"^[0-9]{4}$")
    is_month = t.rlike(r"^[0-9]{4}-[0-9]{2}$")
    is_day = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    full = (
        F.when(is_year, F.concat(t, F.lit("-01-01")))
        .when(is_month, F.concat(t, F.lit("-01")))
        .when(is_day, t)
    )
    parsed = F.when(F.substring(t, 1, 4) != "0000", full.try_cast("date"))
    precision = F.when(parsed.isNotNull(), F.when(is_year, "year").when(is_month, "month").otherwise("day"))
    return parsed, precision


def recording_key(slug: Column, track_id: Column) -> Column:
    """Lower-case hex MD5 of slug + ':' + track_id in UTF-8."""
    return F.md5(F.concat(slug, F.lit(":"), track_id))


def date_key(d: Column) -> Column:
    """yyyyMMdd integer key of a date."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def music_key(raw: Column) -> Column:
    """Normalised musical key: trimmed, first character upper-cased, empty as NULL."""
    t = strip_ws(raw)
    return F.nullif(F.concat(F.upper(t.substr(F.lit(1), F.lit(1))), t.substr(F.lit(2), F.length(t))), F.lit(""))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, with no time zone involved."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def search_query(title: Column) -> Column:
    """Search string for a title: track:"<title>", inner quotes left unescaped."""
    return F.concat(F.lit('track:"'), title, F.lit('"'))
