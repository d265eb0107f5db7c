"""Filters driven by optional value lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_optional_lists(df: DataFrame, allowed: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Keep rows whose value is in the list of every column that has a non-empty list.

    An empty (or missing) list places no restriction on its column, nulls included.  Lists are
    plan literals (``IN`` sets), so the filter is evaluated in generated code and, on a table
    column, pushed down to the Parquet scan.  With every list empty the input is returned as is.
    """
    out = df
    for column, values in allowed.items():
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out
