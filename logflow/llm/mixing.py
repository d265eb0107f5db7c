"""Mixing document sources to target weights.

Each source gets a budget of words.  Whole copies of a source come first.  What is left of its budget
is filled by weighted sampling without replacement (Efraimidis and Spirakis): every document draws an
exponential key, divided by its quality weight, and documents are taken in the order of their keys
until the budget is reached.  The running totals come from one global order by source and key, so
even a source with most of the documents is sorted and summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.joins import broadcast_if_small
from logflow.operators.ranking import add_global_position
from logflow.session import ensure_checkpoint_dir, table_path

#: A source is repeated at most so many times.
MOST_COPIES = 3
#: Weights that sources take in turn, by name.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
#: Sampling weights of documents labelled good and poor; one without a label has weight 1.
GOOD, POOR = 2.0, 0.5

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): their parts of the sum of all sizes.

    Targets are in proportion to the weights, but none exceeds ``most_copies`` times its size.  What
    a source cannot take goes to the others, again by weight.  So all targets are weight times one
    common level, or at their limit; the level rises until everything is shared out.
    """
    limit = F.col("source_size") * float(most_copies)
    level, last = 0.0, None
    while level != last:
        full = limit <= F.col("weight") * level
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        last, level = level, max(level, (total - taken) / weight) if weight else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, seed: int = 42,
                weights: tuple[float, ...] = SOURCE_WEIGHTS,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How often a mix of as many words as ``docs`` (doc_id, text, source) takes each document.

    Sources take ``weights`` in turn, by code point and null last; their budgets are those of
    :func:`source_targets`.  ``quality`` (doc_id, weight) tells how much likelier a document is to be
    drawn early.

    Returns one row per document: doc_id, source, ``size`` (its words), ``source_size``, ``target``
    (words of its source in the mix), ``copies`` (how often the mix takes the whole document) and
    ``taken`` (words so taken).  A source misses its target by half a document at most.

    A null text has no words; documents without words are taken with their source's whole copies
    only.  A null source is a source of its own.  Draws depend on ``seed`` and doc_id alone, so runs
    agree; rows that share an id are drawn together, smaller ones first.  A document whose
    weight is missing, null or not positive has weight 1; of several weights the largest counts.
    Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", "source", size.alias("size"))
    if quality is None:
        sized = sized.withColumn("_weight", F.lit(1.0))
    else:
        best = quality.groupBy("doc_id").agg(F.max(F.col("weight").cast("double")).alias("_weight"))
        sized = sized.join(best, "doc_id", "left")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0**53
    weight = F.when(F.col("_weight") > 0, F.col("_weight")).otherwise(1.0)
    sized = sized.select("doc_id", "source", "size", (-F.log(draw) / weight).alias("_key")).checkpoint()

    by_name = [F.asc_nulls_last("source")]
    sources = add_global_position(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), by_name, "_place")
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int"))
    # Words of all sources before this one: where its running total starts.
    sources = add_global_position(sources.withColumn("weight", turn), by_name, "_start", "source_size")
    sources = source_targets(sources.checkpoint(), most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(
        F.col("source").alias("_source"), "source_size", "target", "_start", whole.alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_rest"))

    placed = add_global_position(
        sized, [*by_name, F.asc("_key"), F.asc("doc_id"), F.asc("size")], "_at", "size")
    mixed = placed.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source")))
    middle = F.col("_at") - F.col("_start") + F.col("size") / 2
    drawn = (F.col("size") > 0) & (middle <= F.col("_rest"))
    copies = (F.col("_whole") + drawn.cast("int")).cast("int")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the ``documents`` table; documents that the ``labels`` table calls good come first."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    weight = F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR)
    mix = mix_sources(docs, labels.select("doc_id", weight.alias("weight")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
