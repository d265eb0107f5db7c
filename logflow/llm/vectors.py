"""Near duplicates among embedding vectors.

Spherical k-means divides the vectors into cells, and the vectors are kept once, in blocks of
neighbouring cells.  Each pair of blocks is compared by a task that reads the two, so what is stored
and shuffled grows with the vectors, not with their pairs.  Within a pair of blocks a vector is only
compared with the cells that can hold a vector close enough to it: two unit vectors with a cosine of
at least t are at most sqrt(2 - 2t) apart, and a vector farther than that from the plane between two
cells has no partner on the other side.  So no pair is lost at the borders.  Cosines are products of
blocks; only counts and the links of a spanning forest leave a task.  Equal vectors are compared as
one that carries their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FloatType

from logflow.llm.components import connected_components
from logflow.session import ensure_checkpoint_dir, table_path

#: Vectors per cell that are aimed at, and so many of a block are multiplied at once.
CELL = 2_000
#: Vectors that k-means is fitted on and cells, at most; all vectors are assigned and compared.
FITTED, CELLS = 20_000, 2_000
#: Vectors of a block, and their bytes, roughly at most.
VISITORS, BLOCK_BYTES = 32_000, 8_000_000
#: Blocks at least, so that few vectors are compared by several tasks too.
BLOCKS = 6
_PLACED = pa.schema([("first", pa.int64()), ("copies", pa.int64()), ("cell", pa.int32()), ("v", pa.binary())])
_BLOCKS = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "copies", "cells", "vectors"))])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; those that are zero or not finite become zero."""
    vectors = np.where(np.isfinite(vectors).all(1, keepdims=True), vectors, 0.0)
    top = np.abs(vectors).max(1, keepdims=True, initial=0)
    vectors = vectors / np.where(top > 0, top, 1)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of ``cells`` groups of unit vectors with similar directions."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i: i + 1_000] @ centres.T).argmax(1)
                                  for i in range(0, len(sample), 1_000)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        used = np.bincount(nearest, minlength=len(centres)) > 0
        centres = unit_rows(np.where(used[:, None], sums, centres))
    return np.unique(centres, axis=0)


def may_visit(x: np.ndarray, own: np.ndarray, centres: np.ndarray, least: float) -> np.ndarray:
    """For each unit vector, of cell ``own``, and each cell, whether a partner can be there."""
    cosine = x @ centres.T
    margin = cosine[np.arange(len(x)), own][:, None] - cosine
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[own]
    return margin <= np.sqrt(2 - 2 * least) * gap + 1e-7


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` of each node, with one root for what the links ``a`` to ``b`` connect."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = (n[apart] for n in (a, b, x, y))
        up = np.arange(len(root))
        np.minimum.at(up, np.maximum(x, y), np.minimum(x, y))
        while (up[up] != up).any():
            up = up[up]
        root = up[root]


def _links(one: tuple, other: tuple | None, centres: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of two blocks to the other block, and a root of what is connected.

    A block is (copies, cells, unit vectors), in the order of cells.  A linked vector counts as many
    times as it has copies.  Without ``other`` the links within ``one`` are found.
    """
    inside = other is None
    (copies, own, x), (home_copies, home_cells, home) = one, one if inside else other
    start = 0 if inside else len(x)
    counts = np.zeros(start + len(home), np.int64)
    root = np.arange(len(counts))
    # Single precision finds what is clearly near or far; the rest is told in double precision.
    short, home_short = x.astype(np.float32), home.astype(np.float32)
    slack = (x.shape[1] + 8) * 2.0**-23
    for at in range(0, len(x), 1_000):
        rows = slice(at, at + 1_000)
        visits = may_visit(x[rows], own[rows], centres, least)
        for first in range(0, len(home), CELL):
            part = slice(first, first + CELL)
            guests = np.flatnonzero(visits[:, np.unique(home_cells[part])].any(1)) + at
            if not len(guests):
                continue
            cosine = short[guests] @ home_short[part].T
            if cosine.max() < least - slack:
                continue
            near = cosine >= least
            unsure = np.flatnonzero((np.abs(cosine - least) <= slack).any(1))
            if len(unsure):
                near[unsure] = x[guests[unsure]] @ home[part].T >= least
            a, b = np.nonzero(near)
            a, b = guests[a], b + first
            if inside:
                a, b = a[a != b], b[a != b]
            np.add.at(counts, a, home_copies[b])
            if not inside:
                np.add.at(counts, b + start, copies[a])
            root = _join(root, a, b + start)
    return counts, root


def _found(good: DataFrame, width: int, total: int, least: float) -> DataFrame:
    """Links among ``total`` vectors of one length: pairs a, b that connect what is linked.

    ``n`` is the number of links of ``a`` that the row stands for.
    """
    entry = np.dtype("f4" if isinstance(good.schema["v"].dataType.elementType, FloatType) else "f8")
    sample = good.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("v").toArrow()["v"]
    sample = np.array(sample.combine_chunks().flatten()).reshape(-1, width).astype(float)
    centres = fit_cells(unit_rows(sample), min(total // CELL + 1, CELLS))
    number = max(total // VISITORS + 1, total * width * entry.itemsize // BLOCK_BYTES + 1, BLOCKS)

    def place(batches):
        for batch in batches:
            raw = np.array(batch.column("v").flatten()).reshape(-1, width)
            cells = [(unit_rows(raw[at: at + 1_000].astype(float)) @ centres.T).argmax(1)
                     for at in range(0, len(raw), 1_000)]
            if cells:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first"), batch.column("copies"),
                     pa.array(np.concatenate(cells), pa.int32()), pa.array([v.tobytes() for v in raw])],
                    schema=_PLACED)

    def pack(batches):
        table = pa.Table.from_batches(batches, _PLACED).sort_by("cell")
        if len(table):
            ids, copies, cells = (table[c].to_numpy() for c in ("first", "copies", "cell"))
            vectors = b"".join(table["v"].to_pylist())
            row = (int(ids.min()), ids.tobytes(), copies.tobytes(), cells.tobytes(), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], f.type) for c, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, sides = [], []
                for side in ("", "_") if row["block"] != row["_block"] else ("",):
                    ids.append(np.frombuffer(row[side + "ids"], np.int64))
                    raw = np.frombuffer(row[side + "vectors"], entry).reshape(-1, width)
                    sides.append((np.frombuffer(row[side + "copies"], np.int64),
                                  np.frombuffer(row[side + "cells"], np.int32), unit_rows(raw.astype(float))))
                counts, root = _links(sides[0], sides[1] if len(sides) > 1 else None, centres, least)
                ids, linked = np.concatenate(ids), np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[linked], ids[root[linked]], counts[linked])],
                    names=["a", "b", "n"])

    unique = good.repartition(number, "h1", "h2").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min("v").alias("v"))
    placed = unique.select("first", "copies", "v").mapInArrow(place, from_arrow_schema(_PLACED))
    blocks = placed.repartitionByRange(number, "cell", "first").coalesce(number).mapInArrow(
        pack, from_arrow_schema(_BLOCKS)).checkpoint()
    others = blocks.toDF(*(f"_{c}" for c in blocks.columns)).hint("shuffle_replicate_nl")
    return blocks.join(others, F.col("block") <= F.col("_block")).mapInArrow(
        compare, "a bigint, b bigint, n bigint")


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept (whether it is the one to keep).  Vectors that are null, empty, zero, or
    hold null or non-finite values have no links, and there are none between vectors of different
    lengths.  Of rows that share a vec_id the smallest vector counts.  Rows without vec_id are
    left out, and so are other columns.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<float>" if single else "array<double>").alias("v"))
    if rows.groupBy("vec_id").count().where("count > 1").limit(1).count():
        rows = rows.groupBy("vec_id").agg(F.min("v").alias("v")).checkpoint()
    good = rows.where("size(v) > 0 AND NOT exists(v, x -> x IS NULL OR isnan(x) "
                      "OR abs(x) = double('inf')) AND exists(v, x -> x != 0)")
    good = good.select("vec_id", "v", F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2"))
    found = rows.sparkSession.createDataFrame([], "a bigint, b bigint, n bigint")
    for width, total in good.groupBy(F.size("v")).count().collect():
        found = found.unionByName(_found(good.where(F.size("v") == width), width, total, least))
    found = found.checkpoint()
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    keys = good.select("vec_id", "h1", "h2")
    unique = keys.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    values = unique.join(counts, "first", "left").join(groups, "first", "left").select(
        "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    linked = keys.join(values, ["h1", "h2"])
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near duplicates in the ``embeddings`` table, whatever their labels."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
