"""Packing of tokenised documents into training sequences of a fixed length.

Only the lengths decide what goes together, and there are no more of them than a sequence has
tokens.  So the whole corpus is counted by length, one small plan is made for these counts, and
each document finds its place from its number among the documents of its length.  The plan pairs
large items first: of the pieces above a third of a sequence at most two fit, so the longest is
matched with the longest that still fits beside it.  Shorter pieces then fill the remaining gaps,
longest first, each into the smallest gap that holds it.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logflow.llm.frames import map_texts
from logflow.session import ensure_checkpoint_dir, table_path

CAPACITY = 2048
END_ID = 0
#: Encoded words kept in memory by a Python worker; beyond that the memory starts anew.
REMEMBERED = 250_000
#: Pieces of one length that are numbered in one task.
NUMBERED_TOGETHER = 20_000

#: White space of the split pattern of byte-level tokenizers: a word never ends before it.
_UNITS = re.compile("[^{0}]+|[{0}]+[^{0}]*".format(
    "\t-\r \x85\xa0  -     　")).findall


#: How byte-level tokenizers cut a text before they merge bytes.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _ranks(model: dict) -> dict[bytes, int]:
    """The vocabulary of a byte-level model as bytes with their ranks.

    In the file, a byte that prints stands for itself and the others, in order, for the characters
    from U+0100.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()}


class WordEncoder(dict):
    """A byte-level tokenizer that encodes each distinct word, with the space before it, once.

    Words go to the faster of two libraries; both give the same ids when the ranks of merges
    follow the ids of their results, and other definitions raise a ``ValueError``.
    """

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [model["vocab"][a + b] for a, b in pairs]
        if ids != sorted(ids):
            raise ValueError("the merges of this tokenizer are not in order of its ids")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = tiktoken.Encoding(
            "words", pat_str=_PATTERN, mergeable_ranks=_ranks(model), special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.words.encode_ordinary(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _UNITS(text)))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those that are longer than a sequence.

    Returns doc_id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32``
    (over little-endian 32-bit ids).  Each document ends with id 0, so a null or empty text has
    this one id.  Of a cut document only the first piece may be shorter than ``capacity``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(part: pa.RecordBatch) -> dict:
        encoder = _encoder(definition)
        out: dict = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        end = END_ID.to_bytes(4, "little")
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
            ids = memoryview(encoder.encode(text.as_py() or "") + end)
            total = len(ids) // 4
            first = (total - 1) % capacity + 1
            starts = [0, *range(first, total, capacity)]
            for piece, start in enumerate(starts):
                stop = start + capacity if piece else first
                out["doc_id"].append(doc_id)
                out["piece"].append(piece)
                out["start"].append(start)
                out["length"].append(stop - start)
                out["ids_crc32"].append(zlib.crc32(ids[4 * start: 4 * stop]))
        return out

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_texts(rows, "text", schema, run)


@dataclass
class _Bins:
    """``count`` sequences with the same content: pairs of (length, how many)."""

    content: list[tuple[int, int]]
    count: int


def plan_bins(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[_Bins]:
    """Distribute ``counts`` (pieces by length) over sequences of ``capacity``."""
    left = dict(counts)
    large = sorted(n for n in left if 3 * n > capacity)
    small = sorted((n for n in left if 3 * n <= capacity), reverse=True)
    gaps: dict[int, list[_Bins]] = {}
    order: list[int] = []

    def put(content: list[tuple[int, int]], count: int) -> None:
        gap = capacity - sum(n * k for n, k in content)
        if gap not in gaps:
            gaps[gap] = []
            insort(order, gap)
        gaps[gap].append(_Bins(content, count))

    while large:
        longest = large[-1]
        fitting = bisect_left(large, capacity - longest + 1) - 1
        if not left[longest]:
            large.pop()
        elif fitting < 0:
            put([(longest, 1)], left[longest])
            left[longest] = 0
        else:
            partner = large[fitting]
            if not left[partner]:
                del large[fitting]
            elif partner == longest:
                if pairs := left[longest] // 2:
                    put([(longest, 2)], pairs)
                if left[longest] % 2:
                    left[longest] = 1
                    del large[-1]
                    rest = bisect_left(large, capacity - longest + 1) - 1
                    while rest >= 0 and not left[large[rest]]:
                        rest -= 1
                    if rest >= 0:
                        left[large[rest]] -= 1
                        put([(longest, 1), (large[rest], 1)], 1)
                    else:
                        put([(longest, 1)], 1)
                left[longest] = 0
            else:
                pairs = min(left[longest], left[partner])
                put([(longest, 1), (partner, 1)], pairs)
                left[longest] -= pairs
                left[partner] -= pairs

    for length in small:
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                put([], -(-left[length] // (capacity // length)))
                continue
            gap = order[at]
            bins = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            each = min(gap // length, left[length])
            used = min(bins.count, left[length] // each)
            put([*bins.content, (length, each)], used)
            left[length] -= each * used
            if used < bins.count:
                put(bins.content, bins.count - used)
    return [b for same in gaps.values() for b in same if b.content]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The places of a sequence are gapless from 0.  Sequence numbers run from 0 without gaps.
    ``pieces`` should be stored, since it is read twice; repeated rows are packed as often as they
    come.  Without pieces the result is empty.
    """
    total = pieces.count()
    shards = total // NUMBERED_TOGETHER + 1
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)))
    sizes = sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_shard",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().limit(capacity).collect()}

    keys, tables, sequence = [], [], 0
    seen = dict.fromkeys(counts, 0)
    for bins in plan_bins(counts, capacity):
        place = 0
        for length, each in bins.content:
            keys.append(length << 44 | seen[length])
            tables.append((seen[length], each, sequence, place))
            seen[length] += each * bins.count
            place += length * each
        sequence += bins.count
    order = np.argsort(keys) if keys else []
    slots = np.array(tables, np.int64).reshape(-1, 4)[order]
    starts = np.array(keys, np.int64)[order]

    def place_pieces(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            slot = slots[np.searchsorted(starts, length << 44 | number, "right") - 1]
            nth = number - slot[:, 0]
            columns = batch.drop_columns(["_number"]).columns
            columns += [pa.array(slot[:, 2] + nth // slot[:, 1]),
                        pa.array(slot[:, 3] + nth % slot[:, 1] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    group = Window.partitionBy("length", "_shard").orderBy(*pieces.columns)
    numbered = (
        sharded.withColumn("_nth", F.row_number().over(group))
        .join(offsets, ["length", "_shard"])
        .select(*pieces.columns, (F.col("_before") + F.col("_nth") - 1).alias("_number"))
    )
    schema = pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"),
                           F.lit(0).cast("bigint").alias("offset")).schema
    names = schema.names
    return numbered.mapInArrow(place_pieces, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack all ``docs``: the columns of :func:`token_pieces` and the place."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer_file, capacity).checkpoint(), capacity)


def run_packed_sequences(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"))
