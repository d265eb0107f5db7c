"""Rankings: top-n per group, group totals on detail rows and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.session import ensure_checkpoint_dir

LOCAL_INDEX_BITS = 33
# Equal rows that one step of their expansion writes.
COPIES_TOGETHER = 10_000


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per group in ``order``; ties must be broken inside ``order``.

    ``row_number() <= n`` is planned with a group limit on both sides of the shuffle, so each
    task forwards at most ``n`` rows per group and a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def with_group_total(df: DataFrame, group: Sequence[str], value: str, total_col: str) -> DataFrame:
    """Add the sum of ``value`` over each group to every row of the group.

    The window has no ordering, so its frame is the whole group.  Use it on rows that are already
    aggregated to a small number per group (after a top-n or a group-by).
    """
    return df.withColumn(total_col, F.sum(value).over(Window.partitionBy(*group)))


def add_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                        copies: str | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total ``order`` without a single-task window.

    A window without ``partitionBy`` would move every row into one task.  Instead the rows are
    range-partitioned and sorted, each row gets its index inside its partition
    (``monotonically_increasing_id`` keeps the partition number in its upper bits), the per-partition
    counts (one row per partition, a proven bound) are turned into offsets, and the offsets are
    joined back by broadcast.  The sorted, indexed rows are checkpointed to the shared checkpoint
    folder so that both uses see the same indices and an executor loss cannot change them.
    ``order`` must be a total order (break ties on a unique key) for positions to be repeatable.
    With ``copies``, a row stands for that many equal rows and gets the position of the first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    indexed = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), LOCAL_INDEX_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), LOCAL_INDEX_BITS))
        .checkpoint(eager=True)
    )
    if copies:
        earlier = Window.partitionBy("_part").orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, -1)
        indexed = indexed.withColumn("_local", F.coalesce(F.sum(copies).over(earlier), F.lit(0)))
    counts = indexed.groupBy("_part").agg(
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    positioned = indexed.join(F.broadcast(offsets), "_part")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).alias(name)
    return positioned.select(*[F.col(c) for c in df.columns], pos)


def sorted_with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """All rows of ``df`` in ``order`` with their 1-based position; ties only between equal rows.

    Equal rows are counted first, so they are sorted as one.  Their positions are then written in
    runs that are spread over tasks, however many rows are equal.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = add_global_position(counted, order, "_first", "_copies")
    last = F.col("_first") + F.col("_copies") - 1
    runs = placed.select(*df.columns, last.alias("_last"), F.explode(
        F.sequence("_first", last, F.lit(COPIES_TOGETHER).cast("bigint"))).alias("_from"))
    end = F.least(F.col("_from") + (COPIES_TOGETHER - 1), F.col("_last"))
    return runs.orderBy("_from").select(*df.columns, F.explode(F.sequence("_from", end)).alias(name))
