"""Repeatable sampling driven by a hash of seed and row key.

A row's fate depends only on the seed and its key, never on partitioning or execution order, so
retried tasks, re-runs and other engines select exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.columns import hash_unit

HASH_RANGE = 2 ** 32


def seeded_key(seed: int, parts: Sequence[str | Column]) -> Column:
    """The text ``seed:part1:part2:...`` that a row's hash is taken of."""
    cols = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                                 for p in parts]
    return F.concat_ws(":", *cols)


def hash_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Bernoulli sample: keep a row when ``hash(seed:key) < fraction * 2^32``.

    A narrow filter (no shuffle); the sample size varies around ``fraction`` times the rows.
    """
    return df.where(hash_unit(seeded_key(seed, key)) < F.lit(fraction * HASH_RANGE))


def hash_top_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest ``hash(seed:key)``, ties by key.

    Planned as a top-k (each task keeps its ``n`` best, one final merge), never a full sort.
    """
    h = hash_unit(seeded_key(seed, [key]))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
