"""Per-group value lists built from pre-counted values.

``collect_list`` over raw rows ships every row of a group to the task that owns the group, so a
key holding a third of the data puts a third of the data into one task's buffer.  Counting each
(group, value) pair first lets Spark combine repeats map-side; the shuffle then carries one row
per distinct value of the group, and the list is rebuilt with ``array_repeat``.  The result is
identical to sorting ``collect_list(value)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_value_lists(df: DataFrame, group: Sequence[Column | str], value: str,
                       out: str) -> DataFrame:
    """One row per group with ``out`` = every non-null ``value`` of the group, repeats kept,
    sorted ascending.  A group whose values are all null gets an empty list."""
    counted = df.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    names = [c for c in counted.columns if c not in ("_v", "_c")]
    pairs = F.sort_array(F.collect_list(
        F.when(F.col("_v").isNotNull(), F.struct("_v", "_c"))))
    grouped = counted.groupBy(*names).agg(pairs.alias("_pairs"))
    expanded = F.flatten(F.transform(
        "_pairs", lambda p: F.array_repeat(p["_v"], p["_c"].cast("int"))))
    return grouped.select(*names, expanded.alias(out))
