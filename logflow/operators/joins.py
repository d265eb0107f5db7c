"""Joins with a size-checked broadcast and a null-safe cogroup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.operators.lists import sorted_value_lists

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is small in rows and in bytes, else unchanged.

    Both are measured by one aggregation.  It is meant for the static side of a stream join; in a
    batch job adaptive execution chooses the join from the sizes it sees at run time.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns),
                F.lit(0))
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str,
                  right_value: str, left_list: str, right_list: str) -> DataFrame:
    """One row per key of either side with the sorted value lists of both sides.

    Each side is reduced to one row per key *before* the join, so the join never multiplies rows,
    and each list is built from pre-counted values, so a hot key ships one row per distinct value.
    Null keys form their own group on both sides and match each other (null-safe equality); a key
    present on one side only gets an empty list for the other.  Null values are left out of the
    lists.
    """
    def lists(df: DataFrame, value: str, out: str, side_key: str) -> DataFrame:
        return sorted_value_lists(df, [F.col(key).alias(side_key)], value, out)

    a = lists(left, left_value, left_list, "_lkey")
    b = lists(right, right_value, right_list, "_rkey")
    joined = a.join(b, a["_lkey"].eqNullSafe(b["_rkey"]), "full")
    left_type = a.schema[left_list].dataType.simpleString()
    right_type = b.schema[right_list].dataType.simpleString()
    return joined.select(
        F.coalesce("_lkey", "_rkey").alias(key),
        F.coalesce(left_list, F.array().cast(left_type)).alias(left_list),
        F.coalesce(right_list, F.array().cast(right_type)).alias(right_list),
    )
