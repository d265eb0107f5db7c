"""Near copies among documents, by their distinct runs of words.

Candidates come from an LSH forest.  A text has 48 MinHash values, and each of 16 trees sorts the
texts by these values, beginning at another one.  Texts that agree in the first three values of an
order are a region.  Within a region, neighbours in the order share the longest prefixes and are
linked first; then only texts that are still apart are compared.  A region with very many texts is
searched deeper: it is cut into stretches of its order, whose texts agree in many more values, and
what is still apart after that meets in blocks.  So the depth follows the region, and no pair that
agrees in the first three values is lost.

Links are then confirmed on full sets in the same way: a group of candidates is compared in one
task, a large one in stretches of its order first, and then what is still apart.  A text that is
linked already is not compared again, so a group of copies costs little more than one comparison
for each of them, and only the links of a spanning forest leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.components import connected_components
from logflow.llm.frames import map_texts
from logflow.llm.words import mix, shingles_of, words_of
from logflow.session import ensure_checkpoint_dir, table_path

U64 = np.uint64
VALUES, TREES = 48, 16
#: Values that the texts of a region agree in.
DEPTH = VALUES // TREES
#: Texts of a region that are compared at once.
LARGE = 20_000
#: Word runs of the candidates whose whole texts are compared at once.
LARGE_TEXTS = 500_000
#: Hashes of texts that are sent to all tasks, at most, to leave other texts where they are.
KNOWN = 4_000_000
#: Agreeing values that make two texts candidates.  Of a pair with 80 % of its word runs in
#: common, fewer agree once in 100,000 times.
AGREE = 26
#: What tells different sets of word runs apart.
SET = ["s1", "s2", "n_shingles"]
_TURNS = mix(np.arange(1, VALUES + 1, dtype=U64)) | U64(1)


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The 48 MinHash values of each text, cut to 16 bits; zeros for texts without words."""
    out = np.zeros((len(bounds) - 1, VALUES), np.uint16)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        short = (shingles >> U64(32)).astype(np.uint32)
        for k in range(VALUES):
            turned = short * np.uint32(_TURNS[k] >> U64(32) | U64(1)) ^ np.uint32(_TURNS[k] & U64(2**32 - 1))
            turned *= np.uint32(0x9E3779B1)
            least = np.minimum.reduceat(turned, bounds[:-1][some])
            out[some, k] = (least * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out


def word_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, two hashes of the set of word runs, and its signature."""
    def run(part: pa.RecordBatch) -> dict:
        hashes, bounds = _distinct(part.column("text"), size)
        some = np.flatnonzero(np.diff(bounds))
        sums = np.zeros((2, len(part)), U64)
        if len(some):
            sums[0, some] = np.add.reduceat(hashes, bounds[:-1][some])
            sums[1, some] = np.add.reduceat(mix(hashes), bounds[:-1][some])
        signature = signatures(hashes, bounds)
        return {"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                "n_shingles": np.diff(bounds),
                "s1": sums[0].view(np.int64), "s2": sums[1].view(np.int64),
                "signature": [s.tobytes() for s in signature.astype(">u2")]}

    return map_texts(_texts_of(docs), "text", "doc_id bigint, text_hash bigint, n_shingles bigint, "
                                              "s1 bigint, s2 bigint, signature binary", run)


def _texts_of(docs: DataFrame) -> DataFrame:
    """The texts with what tells rows apart: doc_id and a hash of the text."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text")


def _whole_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_hash) with their texts; other texts are not shuffled."""
    texts, wanted = _texts_of(docs), rows.select("text_hash").distinct()
    if wanted.count() <= KNOWN:
        texts = texts.join(F.broadcast(wanted), "text_hash", "left_semi")
    return texts.join(rows, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])


def _distinct(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text and each text's bounds among them."""
    shingles, bounds = shingles_of(words_of(texts, lower=True), size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    return shingles[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(bounds) - 1)))


def _tree_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text once per tree, with its region and its signature in the order of the tree."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2")
        values = values.reshape(-1, VALUES)
        for tree in range(TREES):
            turned = np.roll(values, -tree * DEPTH, axis=1)
            key = np.full(len(values), mix(np.array([tree + 1], U64))[0])
            for k in range(DEPTH):
                key = mix(key ^ turned[:, k].astype(U64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([t.tobytes() for t in turned], pa.binary()),
                 pa.array(key.view(np.int64))], names=["node", "signature", "group"])


def _spread(parts: np.ndarray, near) -> Iterator[list[int]]:
    """Items that are linked with each other, directly or over others, as one list for each such set.

    Items of one part are linked already.  ``near(i, others)`` tells which of ``others`` are linked
    to item ``i``; it is only asked about items that are still apart.
    """
    left = np.ones(len(parts), bool)
    for root in range(len(parts)):
        if not left[root]:
            continue
        found = left & (parts == parts[root])
        left &= ~found
        queue = np.flatnonzero(found).tolist()
        for item in queue:
            others = np.flatnonzero(left)
            if not len(others):
                break
            hit = others[near(item, others)]
            if len(hit):
                found = left & np.isin(parts, parts[hit])
                left &= ~found
                queue.extend(np.flatnonzero(found).tolist())
        yield queue


def _runs_and_parts(runs: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The division that joins all items which share a run or a part."""
    label = np.arange(len(runs))
    while True:
        before = label
        for division in (runs, parts):
            least = np.full(division.max(initial=0) + 1, len(runs))
            np.minimum.at(least, division, label)
            label = least[division]
        if (label == before).all():
            return label


def _sorted_blocks(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """``table`` by block and signature, with its signatures, the bounds of blocks, and parts."""
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), ">u2").reshape(-1, VALUES)
    block = table["block"].to_numpy()
    prefix = np.ascontiguousarray(values[:, :4 * DEPTH]).view(">u8").astype(U64)
    order = np.lexsort((*prefix.T[::-1], block))
    block, part = block[order], table["part"].to_numpy()[order]
    cuts = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
    number = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    by_part = np.lexsort((part, number))
    new = np.append(False, (np.diff(part[by_part]) != 0) | (np.diff(number[by_part]) != 0))
    parts = np.empty(len(order), np.int64)
    parts[by_part] = np.cumsum(new)
    return table.take(pa.array(order)), values[order].astype(np.uint16), cuts, parts


def _neighbours(table: pa.Table) -> pa.Table:
    """Join the texts of each block whose signatures agree often enough."""
    table, values, cuts, parts = _sorted_blocks(table)
    ids = table["node"].to_numpy()
    close = (values[1:] == values[:-1]).sum(1) >= AGREE
    close[cuts[1:-1] - 1] = False
    after = np.flatnonzero(close) + 1
    pairs = [np.stack([ids[after], ids[after - 1]])]
    parts = _runs_and_parts(np.cumsum(np.append(False, ~close)), parts)
    # Neighbours are done, so only blocks of three texts and more can hold other pairs.
    apart = np.maximum.reduceat(parts, cuts[:-1]) != np.minimum.reduceat(parts, cuts[:-1])
    for k in np.flatnonzero(apart & (np.diff(cuts) > 2)):
        own, own_ids = (x[cuts[k]: cuts[k + 1]] for x in (values, ids))
        for found in _spread(parts[cuts[k]: cuts[k + 1]],
                             lambda i, rest: (own[rest] == own[i]).sum(1) >= AGREE):
            pairs.append(np.stack([own_ids[found[1:]], np.full(len(found) - 1, own_ids[found[0]])]))
    a, b = np.hstack(pairs)
    return pa.table({"a": a, "b": b})


def _confirm(size: int, share: float):
    """Links on full sets within each block of a task, as pairs that span what is linked."""
    def confirm(table: pa.Table) -> pa.Table:
        table, values, cuts, parts = _sorted_blocks(table)
        ids = table["node"].to_numpy()
        pairs = [np.zeros((2, 0), np.int64)]
        for at, end in zip(cuts, cuts[1:]):
            sets, bounds = _distinct(table["text"].slice(at, end - at).combine_chunks(), size)
            _, sets = np.unique(sets, return_inverse=True)
            length, marks = np.diff(bounds), np.zeros(sets.max(initial=0) + 1, np.int32)
            own = values[at:end]

            def near(i: int, others: np.ndarray) -> np.ndarray:
                short, long_ = np.minimum(length[others], length[i]), np.maximum(length[others], length[i])
                some = np.flatnonzero(100 * short >= share * long_)
                some = some[(own[others[some]] == own[i]).sum(1) >= AGREE]
                out = np.zeros(len(others), bool)
                if len(some):
                    rest = others[some]
                    marks[sets[bounds[i]: bounds[i + 1]]] = 1
                    starts = np.cumsum(length[rest]) - length[rest]
                    at_ = np.arange(length[rest].sum()) + np.repeat(bounds[rest] - starts, length[rest])
                    common = np.add.reduceat(marks[sets[at_]], starts)
                    marks[sets[bounds[i]: bounds[i + 1]]] = 0
                    out[some] = 100 * common >= share * (length[rest] + length[i] - common)
                return out

            for found in _spread(parts[at:end], near):
                found = ids[at + np.array(found)]
                pairs.append(np.stack([found[1:], np.full(len(found) - 1, found[0])]))
        a, b = np.hstack(pairs)
        return pa.table({"a": a, "b": b})
    return confirm


def _linked_within(rows: DataFrame, most: int, links_of: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of what is linked within the groups of ``rows``.

    ``rows`` has node, group, signature and weight.  ``links_of(rows, weight)`` compares rows with
    the same ``block`` that are of different ``part``, ``weight`` being the total of what it gets.
    A group that weighs more than ``most`` is cut into stretches of two signature orders first.
    Where that leaves several parts, every text outside the largest part meets all others of the
    group in blocks.  So a group of copies is sent about twice, however large it is.
    """
    sizes = rows.groupBy("group").agg(F.sum("weight").alias("size"))
    large = sizes.where(F.col("size") > most).checkpoint()
    total, heavy = rows.agg(F.sum("weight")).first()[0] or 0, large.agg(F.sum("size")).first()[0]
    rows = rows.withColumn("part", F.col("node"))
    if not heavy:
        return connected_components(links_of(rows.withColumn("block", F.col("group")), total))
    inside = rows.join(large, "group")
    blocks = rows.join(large, "group", "left_anti").withColumn("block", F.col("group"))
    for first in (0, VALUES // 2):  # two orders, so that stretches of one join those of the other
        order = F.substring("signature", 2 * first + 1, VALUES)
        blocks = blocks.unionByName(inside.drop("size").repartitionByRange(
            2 * heavy // most + 1, "group", order, F.xxhash64("node", F.lit(first))
        ).withColumn("block", F.xxhash64("group", F.lit(first), F.spark_partition_id())))
    found = connected_components(links_of(blocks, total + heavy)).checkpoint()

    inside = inside.drop("part").join(found, "node", "left").withColumn(
        "part", F.coalesce("component", "node"))
    parts = inside.groupBy("group", "part").agg(F.sum("weight").alias("n"))
    largest = F.max(F.struct("n", "part"))
    apart = parts.groupBy("group").agg(
        largest["part"].alias("main"), F.ceil(2 * F.sum("n") / most).alias("blocks"),
        F.ceil(2 * (F.sum("n") - largest["n"]) / most).alias("turns"), F.sum("n").alias("n"),
    ).where("turns > 0").checkpoint()
    sent = apart.agg(F.sum(F.col("n") * F.col("turns") * 2)).first()[0]
    if not sent:
        return found
    own, turn = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node", F.lit(1)), "turns")
    met = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1),
                      lambda t: F.xxhash64("group", own, t))
    meets = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                        lambda b: F.xxhash64("group", b, turn))
    blocks = F.when(F.col("part") == F.col("main"), met).otherwise(F.array_union(met, meets))
    again = inside.join(apart.drop("n"), "group").select(
        "node", "signature", "weight", "part", F.explode(blocks).alias("block"))
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(links.unionByName(links_of(again, sent)))


def _components(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sets of all rows, and for each different set the first row of its component.

    That row is the one with the smallest doc_id, and of several with that the smallest text_hash.
    """
    if percent < 80:
        raise ValueError("candidates are complete from 80 percent on")
    ensure_checkpoint_dir(docs.sparkSession)
    sets = word_sets(docs, size).checkpoint()
    first = F.min(F.struct("doc_id", "text_hash", "signature"))
    unique = sets.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*SET).agg(first.alias("first"))
    unique = unique.select(F.monotonically_increasing_id().alias("node"), *SET, "first.*").checkpoint()

    def candidates(rows: DataFrame, weight: int) -> DataFrame:
        task = F.pmod("block", F.lit(weight // LARGE + 1)).alias("task")
        return rows.select("node", "signature", "part", "block").groupBy(task).applyInArrow(
            _neighbours, "a bigint, b bigint")

    def confirmed(rows: DataFrame, weight: int) -> DataFrame:
        sent = rows.groupBy("node", "signature").agg(F.collect_set(F.struct("block", "part")).alias("to"))
        sent = sent.join(unique.select("node", "doc_id", "text_hash"), "node").checkpoint()
        texts = _whole_texts(docs, sent).select("node", "signature", "text", F.inline("to"))
        task = F.pmod("block", F.lit(2 * weight // LARGE_TEXTS + 1)).alias("task")
        return texts.groupBy(task).applyInArrow(_confirm(size, percent), "a bigint, b bigint")

    keys = unique.select("node", "signature").mapInArrow(
        _tree_keys, "node bigint, signature binary, group bigint").withColumn("weight", F.lit(1))
    groups = _linked_within(keys, LARGE, candidates).withColumnRenamed("component", "group")
    groups = groups.join(unique.select("node", "signature", F.col("n_shingles").alias("weight")), "node")
    found = _linked_within(groups.checkpoint(), LARGE_TEXTS, confirmed)
    labelled = unique.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = labelled.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    return sets, labelled.select("component", *SET).join(firsts, "component").select(*SET, "first")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents that share at least ``percent`` of their distinct runs of ``size`` words.

    Words are runs of other characters than space and U+0009 to U+000D, with A-Z lowered.  A text
    with fewer words has its whole word sequence as its one run; a null text, or one without
    words, has none and is linked with nothing.  Returns, for every row of ``docs``, doc_id,
    n_shingles (distinct runs), component_id (the smallest doc_id reachable over links) and kept
    (whether this is the one to keep).  Different texts that share a doc_id are linked only if they
    are near copies.  Rows without doc_id are never linked and are kept.  Other columns are left out.
    """
    sets, firsts = _components(docs, size, percent)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    return sets.join(firsts, SET, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near copies in the ``documents`` table: 85 % of their runs of three words in common."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_copies(docs, size=3, percent=85)


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Different texts that share a doc_id all stay unless they are near copies.  Of rows with equal
    doc_id and text one stays, also where both are null.
    """
    sets, firsts = _components(docs, size, percent)
    row = F.struct("doc_id", "text_hash")
    gone = sets.where("doc_id IS NOT NULL").join(firsts, SET).where(row != F.col("first")).select(
        F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash")).distinct()
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = (F.col("doc_id") == F.col("_gone_id")) & (F.col("_text_hash") == F.col("_gone_hash"))
    return rows.join(gone, same, "left_anti").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
