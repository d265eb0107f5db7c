"""Document quality from a factorisation machine.

A text is described by its hashed words, by statistics of its structure, and by its size.  The
machine gives each of these features a weight and a short vector; the products of two vectors are
the weights of feature pairs.  All pairs together take linear time, because the sum over pairs is
half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.frames import map_texts, rewrite_texts
from logflow.llm.words import Words, words_of
from logflow.session import table_path

HASH_BITS = 13
FACTORS = 8
#: Most labelled documents that a model is fitted on.
MOST_LABELLED = 8_000
#: Scores from here on count as good.
THRESHOLD = 0.3

_CLASSES = np.zeros((6, 256))
_CLASSES[0, 65:91] = 1  # capitals
_CLASSES[1, 97:123] = 1  # small letters
_CLASSES[2, 48:58] = 1  # digits
_CLASSES[3, [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'\"-"]] = 1
_CLASSES[4, [ord("."), ord(",")]] = 1
_CLASSES[5, 10] = 1  # lines
STATISTICS = 12
WIDTH = (1 << HASH_BITS) + STATISTICS


@dataclass
class Features:
    """Sparse rows: those of text ``i`` are ``columns[bounds[i]:bounds[i + 1]]`` with values."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _statistics(words: Words, distinct: np.ndarray) -> np.ndarray:
    """Per text: shares of character classes, of odd and repeated words, and sizes; all 0 to 1."""
    n, counts = len(words.counts), words.counts.astype(float)
    out = np.zeros((n, STATISTICS))
    if len(words.starts):
        used = np.flatnonzero(counts)
        first = words.starts[words.bounds[:-1][used]]
        for k, table in enumerate(_CLASSES):
            out[used, k] = np.add.reduceat(table[words.data], first)
        length = np.diff(np.append(first, len(words.data)))
        out[used, :6] /= length[:, None]
        out[:, 4:6] *= 4
        size = np.minimum(words.ends - words.starts, 40)
        per_word = words.bounds[:-1][used]
        out[used, 6] = np.add.reduceat(size, per_word) / counts[used] / 40
        out[used, 7] = np.add.reduceat((size == 1).astype(float), per_word) / counts[used]
        out[used, 8] = np.log(length) / 16
        same = np.zeros(len(words.hashes))
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        out[used, 9] = np.add.reduceat(same, per_word) / counts[used]
        out[used, 10] = distinct[used] / counts[used]
    out[:, 11] = counts == 0
    return np.minimum(out, 1)


def features_of(texts: pa.Array) -> Features:
    """Features of whole texts; a null or empty text has only the statistic that says so."""
    words = words_of(texts)
    n = len(texts)
    key = words.owners() << HASH_BITS | (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    key, times = np.unique(key, return_counts=True)
    owner = key >> HASH_BITS
    statistics = _statistics(words, np.bincount(owner, minlength=n))
    norm = np.sqrt(np.bincount(owner, times.astype(float) ** 2, minlength=n))
    row = np.concatenate([owner, np.repeat(np.arange(n), STATISTICS)])
    column = np.concatenate([key & ((1 << HASH_BITS) - 1),
                             np.tile(np.arange(1 << HASH_BITS, WIDTH), n)])
    value = np.concatenate([times / norm[owner], statistics.ravel()])
    order = np.argsort(row, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))])
    return Features(column[order].astype(np.int32), value[order].astype(np.float32), bounds)


class FactorisationMachine:
    """Logistic regression with weights for features and, through factors, for feature pairs."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bias = 0.0
        self.weights = np.zeros((WIDTH, 1 + FACTORS), np.float32)
        self.weights[:, 1:] = random.normal(0, 0.02, (WIDTH, FACTORS))

    def _forward(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = self.weights[f.columns] * f.values[:, None]
        sums = np.add.reduceat(part, f.bounds[:-1])
        squares = np.add.reduceat(part[:, 1:] ** 2, f.bounds[:-1]).sum(1)
        margin = self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
        return 1 / (1 + np.exp(-np.clip(margin.astype(float), -30, 30))), sums, part

    def score(self, features: Features) -> np.ndarray:
        """The probability of label 1 for each text."""
        return self._forward(features)[0]

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
            epochs: int = 12, rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> None:
        """Fit to ``rows`` of (columns, values) by Adam on batches of 64."""
        random = np.random.default_rng(seed)
        first, second, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), 64):
                batch = order[at: at + 64]
                sizes = [len(rows[i][0]) for i in batch]
                f = Features(np.concatenate([rows[i][0] for i in batch]),
                             np.concatenate([rows[i][1] for i in batch]),
                             np.concatenate([[0], np.cumsum(sizes)]))
                score, sums, part = self._forward(f)
                error = ((score - labels[batch]) / len(batch)).astype(np.float32)
                slope = np.repeat(sums, sizes, 0) - part
                slope[:, 0] = 1
                slope *= (np.repeat(error, sizes) * f.values)[:, None]
                change = np.zeros_like(self.weights)
                np.add.at(change, f.columns, slope)
                change += decay * self.weights
                step += 1
                first += 0.1 * (change - first)
                second += 0.001 * (change**2 - second)
                size = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                self.weights -= size * first / (np.sqrt(second) + 1e-8)
                self.bias -= rate * float(error.sum())


def is_held_out(doc_id: Column) -> Column:
    """Whether a document serves for testing only: a fifth of all, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame,
                most: int = MOST_LABELLED) -> FactorisationMachine:
    """Fit a model to ``labels.quality`` (doc_id, quality 0 or 1) over the texts of ``docs``.

    At most ``most`` labelled documents are used, the same ones in every run; held-out documents
    and null labels never are.  Without any label every text scores 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                     & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(part: pa.RecordBatch) -> dict:
        f = features_of(part.column("text"))
        return {
            "doc_id": part.column("doc_id"), "label": part.column("label"),
            "columns": [f.columns[a:b].tobytes() for a, b in zip(f.bounds, f.bounds[1:])],
            "numbers": [f.values[a:b].tobytes() for a, b in zip(f.bounds, f.bounds[1:])],
        }

    schema = "doc_id bigint, label int, columns binary, numbers binary"
    found = sorted(map(tuple, map_texts(rows, "text", schema, run).limit(2 * most).collect()))
    model = FactorisationMachine()
    if found:
        sparse = [(np.frombuffer(c, np.int32), np.frombuffer(v, np.float32))
                  for _, _, c, v in found]
        model.fit(sparse, np.array([float(label) for _, label, _, _ in found]))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine,
                  threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for every document."""
    def run(part: pa.RecordBatch) -> dict:
        score = model.score(features_of(part.column("text")))
        return {"doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "score": score, "predicted": score >= threshold}

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return map_texts(rows, "text",
                     "doc_id bigint, held_out boolean, score double, predicted int", run)


def keep_good(docs: DataFrame, model: FactorisationMachine,
              threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(model.score(features_of(part.column("text"))) >= threshold))

    return rewrite_texts(docs, "text", run)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to the ``labels`` table and score every text of ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_quality(docs, fit_quality(docs, labels))
