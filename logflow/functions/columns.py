"""Column expressions for parsing delimited log text and deriving keys.

Every helper returns a ``Column`` built from Spark built-ins, so parsing stays inside whole-stage
code generation and works the same on a batch table and on a stream.

Regular expressions anchor the end of text with ``\\z``: Java's ``$`` also matches before a final
line terminator, which would let ``"12\\r"`` pass as digits or strip two carriage returns at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Largest epoch-millisecond value whose microsecond timestamp still fits a signed 64-bit integer.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _java_regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_fields(text: Column | str, sep: str) -> Column:
    """Split ``text`` on the single character ``sep``, dropping trailing empty fields.

    This is the field rule of the log formats: leading and inner empty fields are kept, an empty
    text gives one empty field and a non-empty text made only of separators gives none.
    ``F.split`` alone would keep trailing empties, so they are trimmed first.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(col, F.lit(sep))
    no_fields = F.array().cast("array<string>")
    return F.when((col != F.lit("")) & (trimmed == F.lit("")), no_fields).otherwise(
        F.split(trimmed, _java_regex_literal(sep), -1)
    )


def field(parts: Column, index: int) -> Column:
    """The 0-based field ``index`` of an array, or null when the array is shorter."""
    return F.get(parts, index)


def digits_as_long(text: Column) -> Column:
    """``text`` as a bigint when it is only decimal digits and fits a signed 64-bit integer."""
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


def date_or_null(text: Column, pattern: str) -> Column:
    """A date parsed with ``pattern`` ('yyyy-MM-dd' or 'yyyyMMdd'), null unless exact and real.

    The digit layout is checked first so that short months or days, signs and padding are
    rejected; ``try_to_date`` then rejects impossible dates such as February 30.
    """
    layouts = {"yyyy-MM-dd": "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z", "yyyyMMdd": "^[0-9]{8}\\z"}
    return F.when(text.rlike(layouts[pattern]), F.try_to_date(text, pattern))


def null_text(text: Column) -> Column:
    """Null for the text ``null`` in any letter case, otherwise the text unchanged."""
    return F.when(F.lower(text) != F.lit("null"), text)


def epoch_millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp (UTC instant), null when out of the timestamp range."""
    return F.when(millis <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def hash_unit(text: Column) -> Column:
    """First 8 hex digits of the lower-case MD5 of ``text`` as an unsigned integer (0 .. 2^32-1).

    Used for repeatable sampling: the value depends only on the text, so every run and every
    partitioning picks the same rows.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
