"""Removal of passages that occur more than once in a corpus.

Every run of ``window`` words is an edge of a de Bruijn graph over word sequences.  Storing all
edges would take many times the text, but most lie on paths without branches, which are handled as
one.  A path is the run of neighbouring windows that share their *anchor*: the inner run of
``ANCHOR`` words with the smallest hash.  Equal windows have equal anchors, so:

1. Each group of documents sends one key per path: its anchor, and a hash of all its words.
2. The keys of one anchor meet in one place.  A path that occurs again, and is the only one of its
   anchor, is repeated as a whole; an anchor with one path that occurs once is not repeated.
3. Where paths branch, that is, where an anchor has several, their single windows are sent and
   counted in the same way.
4. The answers go back to the groups of documents, joined on the group, where the coordinates of
   the windows tell which words they cover.

Keys travel as arrays, each distinct key once per group, so a passage that a third of all
documents share costs each group one key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logflow.llm.words import Words, mix, run_hashes, words_of
from logflow.session import table_path

U64 = np.uint64
WINDOW = 35
ANCHOR = 10
#: Text bytes of a group of documents, and keys that meet in one place, on average.
GROUP_BYTES = 1_500_000
KEYS_TOGETHER = 100_000
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
_KEYS = "to bigint, _repeat_group bigint, kind int, a binary, b binary, many binary"


@dataclass
class Paths:
    """Paths of a slice: windows ``first`` to ``last``, and their keys ``a`` (anchor) and ``b``."""

    first: np.ndarray
    last: np.ndarray
    a: np.ndarray
    b: np.ndarray


def paths_of(words: Words, window: int, anchor: int) -> Paths:
    """All paths of windows that share their anchor; windows never cross texts."""
    hashes, n = words.hashes, len(words.hashes)
    at = np.arange(max(n - anchor + 1, 0))
    inner = run_hashes(hashes, at, at + anchor)
    # The sliding minimum of hash and place finds the leftmost smallest anchor of each window.
    least = (inner & ~U64((1 << 28) - 1)) | at.astype(U64)
    span, size = window - anchor + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:]) if len(least) > size else least[:0]
        size *= 2
    if size < span and len(least):
        least = np.minimum(least[: len(least) - (span - size)], least[span - size:])
    place = (least & U64((1 << 28) - 1)).astype(np.int64)
    end = np.repeat(words.bounds[1:], words.counts)[: len(place)]
    start = np.flatnonzero(np.arange(len(place)) + window <= end)
    place, owner = place[start], end[start]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else start
    place = place[new]
    b = run_hashes(hashes, first, last + window)
    shape = (place - first) * 4096 + (last - first)
    return Paths(first, last, inner[place], mix(b + mix(shape.astype(U64))))


def _windows(paths: Paths, chosen: np.ndarray) -> np.ndarray:
    """The window numbers of the chosen paths."""
    first, size = paths.first[chosen], (paths.last - paths.first + 1)[chosen]
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first - before, size)


def _one(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * U64(0x9E3779B97F4A7C15) ^ b)


def _send(group: int, kind: int, a: np.ndarray, b: np.ndarray, places: int) -> list[tuple]:
    """Rows that carry each distinct key to its place, with a mark for those that came twice."""
    _, index, times = np.unique(_one(a, b), return_index=True, return_counts=True)
    a, b = a[index], b[index]
    to = (mix(a) % U64(places)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order])) + 1
    return [(int(to[part[0]]), group, kind, a[part].tobytes(), b[part].tobytes(),
             (times[part] > 1).tobytes()) for part in np.split(order, cuts) if len(part)]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)],
                    schema=schema)


def _meet(schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Judge all keys of one place: kind 1 is repeated as a whole, kind 2 is to be looked into."""
    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        a = np.concatenate([np.frombuffer(r["a"], U64) for r in rows])
        b = np.concatenate([np.frombuffer(r["b"], U64) for r in rows])
        times = np.concatenate([np.frombuffer(r["many"], np.uint8) for r in rows]) + 1
        source = np.repeat(np.arange(len(rows)), [len(r["many"]) for r in rows])
        order = np.lexsort((b, a))
        new_a = np.append(True, a[order][1:] != a[order][:-1])
        new = new_a | np.append(True, b[order][1:] != b[order][:-1])
        key, anchor = np.cumsum(new) - 1, np.cumsum(new_a) - 1
        total = np.bincount(key, times[order])
        kinds = np.bincount(anchor[new])
        answer = np.where(kinds[anchor] > 1, 2, total[key] > 1)
        if rows[0]["kind"] == 2:  # single windows
            answer = np.where(total[key] > 1, 3, 0)
        out = []
        for value in (1, 2, 3):
            found = order[answer == value]
            found = found[np.argsort(source[found], kind="stable")]
            for part in np.split(found, np.flatnonzero(np.diff(source[found])) + 1):
                if len(part):
                    out.append((0, rows[source[part[0]]]["_repeat_group"], value, a[part].tobytes(),
                                b[part].tobytes(), b""))
        return _table(out, schema)
    return meet


class RepeatFinder:
    """Finds the words of ``docs`` that lie in repeated windows, and applies a function to them."""

    def __init__(self, docs: DataFrame, window: int = WINDOW):
        if window < 2:
            raise ValueError("a window has two words at least")
        self.window, self.anchor = window, min(ANCHOR, (window + 1) // 2)
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.places = size // 60 // KEYS_TOGETHER + 1
        group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // GROUP_BYTES + 1))
        self.grouped = docs.withColumn("_repeat_group", group).groupBy("_repeat_group")

    def covered(self, apply: Callable[[pa.Table, Words, np.ndarray], pa.Table],
                schema) -> DataFrame:
        """``apply`` to each group of documents, its words, and which of them are repeated."""
        window, anchor, places = self.window, self.anchor, self.places
        keys = to_arrow_schema(StructType.fromDDL(_KEYS))

        def send_paths(table: pa.Table) -> pa.Table:
            paths = paths_of(words_of(_texts(table)), window, anchor)
            return _table(_send(table["_repeat_group"][0].as_py(), 1, paths.a, paths.b, places), keys)

        def known(answers: pa.Table, kind: int) -> np.ndarray:
            rows = [r for r in answers.to_pylist() if r["kind"] == kind]
            return _one(*(np.frombuffer(b"".join(r[c] for r in rows), U64) for c in "ab"))

        def branching(table: pa.Table, answers: pa.Table):
            words = words_of(_texts(table))
            paths = paths_of(words, window, anchor)
            own = _one(paths.a, paths.b)
            at = _windows(paths, np.isin(own, known(answers, 2)))
            a = run_hashes(words.hashes, at, at + window)
            b = run_hashes(words.hashes, at, at + window, _OTHER_BASE)
            return words, paths, own, at, a, b

        def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return _table([], keys)
            *_, a, b = branching(table, answers)
            return _table(_send(table["_repeat_group"][0].as_py(), 2, a, b, places), keys)

        def cover(table: pa.Table, answers: pa.Table) -> pa.Table:
            words, paths, own, at, a, b = branching(table, answers)
            whole = _windows(paths, np.isin(own, known(answers, 1)))
            found = np.concatenate([whole, at[np.isin(_one(a, b), known(answers, 3))]])
            edge = np.bincount(found, minlength=len(words.hashes) + 1)
            edge = edge - np.bincount(found + window, minlength=len(edge))[: len(edge)]
            return apply(table, words, np.cumsum(edge)[:-1] > 0)

        meet = _meet(keys)
        paths = self.grouped.applyInArrow(send_paths, _KEYS)
        paths = paths.groupBy("to").applyInArrow(meet, _KEYS)
        windows = self.grouped.cogroup(paths.groupBy("_repeat_group")).applyInArrow(send_windows, _KEYS)
        windows = windows.groupBy("to").applyInArrow(meet, _KEYS)
        answers = paths.unionByName(windows).groupBy("_repeat_group")
        return self.grouped.cogroup(answers).applyInArrow(cover, schema)


def _texts(table: pa.Table) -> pa.Array:
    return table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that lie in a window of words that occurs more than once.

    All occurrences go, also those within one document and in repeated rows.  Such a text keeps
    its other words with the white space before them; a text without repeats, null or empty stays
    as it is.  All rows and other columns stay.
    """
    schema = docs.schema

    def clean(table: pa.Table, words: Words, repeated: np.ndarray) -> pa.Table:
        texts = table["text"].to_pylist()
        for i in np.unique(np.searchsorted(words.bounds, np.flatnonzero(repeated), "right") - 1):
            part = slice(words.bounds[i], words.bounds[i + 1])
            first = words.starts[part][0]
            from_ = np.append(first, words.ends[part][:-1])
            kept = ~repeated[part]
            texts[i] = b"".join(
                words.data[s:e].tobytes() for s, e in zip(from_[kept], words.ends[part][kept])
            ).decode().strip()
        table = table.drop_columns(["_repeat_group"])
        at = table.schema.get_field_index("text")
        return table.set_column(at, table.schema.field(at), pa.array(texts, table.schema.types[at]))

    return RepeatFinder(docs, window).covered(clean, schema)


def repeat_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, and kept_sha256 over the kept words joined by one space."""
    def digest(table: pa.Table, words: Words, repeated: np.ndarray) -> pa.Table:
        removed = np.add.accumulate(np.append(0, repeated))[words.bounds]
        hashes = []
        for i, text in enumerate(table["text"].to_pylist()):
            kept = (text or "").encode().split()
            if removed[i + 1] > removed[i]:
                kept = compress(kept, ~repeated[words.bounds[i]: words.bounds[i + 1]])
            hashes.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.table({"doc_id": table["doc_id"], "n_words": words.counts,
                         "n_removed": np.diff(removed), "kept_sha256": hashes})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return RepeatFinder(rows, window).covered(
        digest, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words and more from the ``documents`` table."""
    return repeat_digests(spark.read.parquet(table_path(data_dir, "documents")))
