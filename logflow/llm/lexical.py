"""Ranked search of many items' terms over all documents at once.

The search runs in reverse: the items are the small side, so an inverted index over their terms goes
to every task, and the documents stream through it.  A first pass counts how many documents hold
each term.  In the second, each document's term counts add to the scores of the items that share
its terms, and each task keeps a bounded heap per item.  The heaps are merged at the end.  No
document is stored, shuffled or sent anywhere.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.frames import text_slices
from logflow.operators.ranking import top_n_per_group
from logflow.session import table_path

#: Text bytes of the items that are searched in one pass; more items take more passes.
PASS_BYTES = 16_000_000
#: Weight of a term's frequency against the length of a document, in hundredths.
LENGTH_SHARE = 90

# Terms are runs of letters and digits and of all characters beyond ASCII; only A-Z change case.
_TERM_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, with repeats; none without text."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Counter]]:
    """Id and term counts of each document that has a term."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            for doc_id, text in zip(*(part.column(c) for c in ("doc_id", "text")), strict=True):
                if counts := Counter(terms_of(text.as_py())):
                    yield doc_id.as_py(), counts


def _statistics(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, all their terms, and how many documents hold each of ``terms``."""
    def count(batches):
        found, n, total = Counter(), 0, 0
        for _, counts in _documents(batches):
            found.update(counts.keys() & terms)
            n += 1
            total += counts.total()
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, b"", *found], pa.binary()),
            "n": pa.array([n, total, *found.values()], pa.int64())})

    rows = docs.mapInArrow(count, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {None if r.term is None else bytes(r.term): r.n for r in rows.collect()}
    return found.pop(None, 0), found.pop(b"", 0), found


def _search(docs: DataFrame, items: list[tuple[int, set[bytes]]], most: int) -> DataFrame:
    """The ``most`` best documents of each numbered item that each task has seen."""
    n_docs, n_terms, holders = _statistics(docs, set().union(*(terms for _, terms in items)))
    postings = defaultdict(list)
    for place, (_, terms) in enumerate(items):
        for term in terms & holders.keys():
            postings[term].append(place)
    index = {
        term: (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))), np.array(places))
        for term, places in postings.items()}
    numbers = [number for number, _ in items]

    def rank(batches):
        heaps: list[list[tuple[int, int]]] = [[] for _ in numbers]
        least = np.ones(len(numbers), np.int64)
        for doc_id, counts in _documents(batches):
            if doc_id is None:
                continue
            share = 100 - LENGTH_SHARE + LENGTH_SHARE * counts.total() * n_docs // n_terms
            scores = np.zeros(len(numbers), np.int64)
            for term in counts.keys() & index.keys():
                weight, places = index[term]
                tf = counts[term]
                scores[places] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * share))
            for place in np.flatnonzero(scores >= least).tolist():
                heap, entry = heaps[place], (int(scores[place]), -doc_id)
                if len(heap) < most:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == most:
                    least[place] = heap[0][0]
        best = [(number, -doc, score) for number, heap in zip(numbers, heaps, strict=True)
                for score, doc in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in best], pa.int64()) for k in range(3)],
            ["item", "doc_id", "score"])

    return docs.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Rank all documents (doc_id, text) for each item (item_id, text) by the terms they share.

    Returns item_id, rank (from 1), doc_id and score for the ``most`` documents with the highest
    score above 0, equal scores by doc_id.  Scores are whole numbers: rare terms weigh more, a
    term's repeats count ever less, and long documents need more of them.

    Texts that are null or have no term match nothing.  Items that share an id are searched as one
    with all their terms; so are those without id.  Documents without id count in the statistics
    but are not returned; each row of a repeated id is a document of its own.  Other columns are
    left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    key = F.xxhash64("item_id", F.col("item_id").isNull())
    items = items.select("item_id", "text", key.alias("item"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.col("item"), F.lit(passes)) == number)
        terms: dict[int, set[bytes]] = defaultdict(set)
        for row in part.select("item", "text").toLocalIterator():
            terms[row.item].update(terms_of(row.text))
        best = _search(docs, sorted(terms.items()), most)
        found = best if found is None else found.unionByName(best)
    ranked = top_n_per_group(found, ["item"], [F.desc("score"), F.asc("doc_id")], most, "rank")
    names = items.select("item", "item_id").distinct()
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each item of the ``benchmark`` table, of all ``documents``."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return search_documents(docs, items)
