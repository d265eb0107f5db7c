"""Exact byte-pair encoding with the vocabulary of a SentencePiece model.

The library merges the best-ranked adjacent pair of pieces until none is left.  The same result is
the only split of a text whose adjacent pieces are *compatible*: merging the characters of two of
them again gives just these two.  :class:`PieceEncoder` finds that split from left to right.  An
Aho-Corasick automaton gives the longest piece at each position that the search reaches, and a table
the next shorter one that begins it; the first compatible piece is taken.  Where none fits, the
search steps back and marks the position as failed in a bit field, so no position is tried twice.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import Counter
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.frames import map_texts
from logflow.session import table_path

SPACE = "▁"
#: Encoded words kept in memory by a Python worker; beyond that the memory starts anew.
REMEMBERED = 500_000


class _Memory(dict):
    """Results of ``function`` by argument, forgotten together when there are too many."""

    def __init__(self, function, most: int = REMEMBERED):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Encodes texts as the ids of a SentencePiece byte-pair model with byte fallback.

    The model must leave texts as they are (identity normaliser, dummy prefix, no removal of
    white space) and have no piece in which a space mark follows another character; other models
    raise a ``ValueError``.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m, size = self.model, self.model.get_piece_size()
        self.ids = {
            m.id_to_piece(i): i for i in range(size)
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))
        }
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        probe = "  a  b "
        if (any(SPACE in p.lstrip(SPACE) for p in self.ids) or m.unk_id() in self.bytes
                or m.decode(m.encode(probe)) != probe or m.encode("", out_type=int)):
            raise ValueError("this SentencePiece model changes white space or crosses words")
        self.rank = {p: -m.get_score(i) for p, i in self.ids.items()}
        #: The two pieces that the last merge of a longer piece joins.
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            before = self.merge(piece, 2)
            if len(before) < 2 or (len(before) == 2 and len(self.merge(piece)) == 1):
                self.automaton.add_word(piece, piece)
                if len(before) == 2:
                    self.halves[piece] = (before[0], before[1])
        self.automaton.make_automaton()
        #: When a piece is made: merges go by rank, and single characters are there from the start.
        self.made = {p: self.rank[p] for p in self.halves}
        #: Pieces that share their rank with others, and those made before a part of theirs.
        shared = {r for r, n in Counter(self.made.values()).items() if n > 1}
        self.unordered = {p for p, pair in self.halves.items() if self.made[p] in shared
                          or any(self.made.get(half, -np.inf) >= self.made[p] for half in pair)}
        #: The longest shorter piece that begins a piece.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.automaton), None)
                        for p in self.automaton}
        self.longest_piece = max(map(len, self.shorter))
        inner = "".join(p for p in self.ids if len(p) > 1)
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        cut = f"[{alone}]|" if alone else ""
        self.units = re.compile(f"{cut}{SPACE}*[^{SPACE}{alone}]+|{SPACE}+").findall
        self.fits = _Memory(lambda pair: self.compatible(*pair))
        self.packed = _Memory(lambda unit: self._pack(self.split(unit)))

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Merge the best pair, the leftmost of equals, until no pair makes a piece or only
        ``least`` parts are left."""
        parts, rank = list(text), self.rank
        while len(parts) > least:
            best = min(
                (rank[pair], i) if (pair := parts[i] + parts[i + 1]) in rank else (np.inf, i)
                for i in range(len(parts) - 1)
            )
            if best[0] == np.inf:
                break
            parts[best[1]: best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces again gives just these two.

        The merges are undone from the last to the first, and only those at the border matter: at
        no time may the two parts that meet there make a piece of a better rank than the merge that
        takes one of them away.  Of equal merges the left one comes first.  Pieces without a rank
        of their own, such as runs of spaces, are merged again in full.
        """
        if left in self.unordered or right in self.unordered:
            return self.merge(left + right) == [left, right]
        rank, made, halves = self.rank, self.made, self.halves
        left_until = right_until = np.inf
        while True:
            joined = rank.get(left + right)
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            left_made, right_made = made.get(left, -np.inf), made.get(right, -np.inf)
            if left_made > right_made:
                left_until, left = left_made, halves[left][1]
            elif right in halves:
                right_until, right = right_made, halves[right][0]
            else:
                return True

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; a character outside the vocabulary is a piece of its own."""
        found: list[str] = []
        pos, failed, last = 0, 0, None
        fits, shorter, longest = self.fits, self.shorter, self.automaton.iter_long
        reach = self.longest_piece + 1
        while piece := text[pos: pos + reach]:
            if piece not in shorter:  # else the whole rest is a piece, and the longest
                end, piece = next(longest(text, pos), (pos, ""))
                if end + 1 - len(piece) != pos:
                    piece = text[pos]
            while (last and not fits[last, piece]) or (failed and failed >> (pos + len(piece)) & 1):
                piece = shorter.get(piece)
                while piece is None:
                    failed |= 1 << pos
                    if not found:
                        raise ValueError("no split of compatible pieces")
                    piece = found.pop()
                    pos -= len(piece)
                    last = found[-1] if found else None
                    piece = shorter.get(piece)
            found.append(piece)
            pos += len(piece)
            last = piece
        return found

    def _pack(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            if (i := self.ids.get(piece)) is None:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(i)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str, add_ends: bool = True) -> np.ndarray:
        """The ids of ``text`` as little-endian 32-bit integers, with begin and end ids."""
        marked = (SPACE + text).replace(" ", SPACE) if text else ""
        body = b"".join(map(self.packed.__getitem__, self.units(marked)))
        if add_ends:
            ends = np.array([self.model.bos_id(), self.model.eos_id()], "<u4").tobytes()
            body = ends[:4] + body + ends[4:]
        return np.frombuffer(body, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_file: str, digests: bool = False) -> DataFrame:
    """Encode ``text`` of ``docs``: doc_id, ``ids`` (with begin and end ids) and ``decoded`` text.

    With ``digests``, the sequences come as n_tokens, ids_sha256 (over little-endian 32-bit ids)
    and decoded_sha256 instead.  A null text is an empty one; it has only the two end ids.  Every
    input row gives one row.  Other columns are left out.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(part: pa.RecordBatch) -> dict:
        encoder = _encoder(model)
        out: dict = {"doc_id": part.column("doc_id"), "ids": [], "decoded": [], "n_tokens": [],
                     "ids_sha256": [], "decoded_sha256": []}
        for text in part.column("text"):
            ids = encoder.encode(text.as_py() or "")
            decoded = encoder.decode(ids)
            if digests:
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            else:
                out["ids"].append(ids.astype(np.int32))
                out["decoded"].append(decoded)
        return out

    schema = ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
              if digests else "doc_id bigint, ids array<int>, decoded string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    return map_texts(rows, "text", schema, run)


def run_piece_digests(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of the ``documents`` table and report digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_texts(docs, os.path.join(folder, "piece_bpe_32k.model"), digests=True)
