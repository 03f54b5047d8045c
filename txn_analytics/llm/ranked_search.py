"""Ranked lexical search of all documents for a set of query texts.

Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower
case. A term weighs more the fewer documents hold it; within a document its
occurrences count with diminishing returns, and less in long documents. All
scores are integers, so the ranking does not depend on the order of summation.

The first pass keeps, of every document, its length and how often it holds each
query term; these rows are the index. The second pass evaluates each query over
shards of the index, one term at a time, the rarest first. A document gets an
accumulator when one of its terms comes up. Once the terms still to come cannot
lift a new document to the k-th best partial score, no accumulator is added, and
those that exist are completed exactly. The best k of all tasks are merged.

Queries are answered in blocks of bounded vocabulary, so any number of them can
be asked. Null and empty texts have no terms, match nothing and do not count as
documents. Rows without ``doc_id`` count in the statistics but are not returned.
Repeated documents each take a rank; repeated queries are answered once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import read_table

TOP = 10
# Query terms that one pass over the documents looks for.
BLOCK_TERMS = 200_000
PIECE_BYTES = 1 << 20
INDEX_ROW = "doc_id long, length long, terms array<int>, counts array<long>"
ANSWER_ROW = "query long, doc_id long, score long"

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists from pieces of bounded size."""
    at = 0
    while at < len(text):
        piece = text[at : at + PIECE_BYTES].translate(_TERM_BYTES)
        if at + PIECE_BYTES < len(text):
            cut = piece.rfind(b" ") + 1
            if not cut:  # one term fills the piece
                rest = text[at:].translate(_TERM_BYTES)
                piece = rest[: rest.find(b" ") + 1] or rest
            else:
                piece = piece[:cut]
        at += len(piece)
        yield piece.split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted({t for piece in terms(text.as_py() or b"") for t in piece}) for text in batch["text"]]
        yield pa.record_batch([batch["query"], pa.array(found, pa.list_(pa.binary()))], ["query", "terms"])


def _index(vocabulary: dict[bytes, int]):
    """Maps (doc_id, text) to index rows."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch["text"]:
                length, found = 0, Counter()
                for piece in terms(text.as_py() or b""):
                    length += len(piece)
                    found.update(map(vocabulary.get, piece))
                found.pop(None, None)
                lengths.append(length)
                held.append(list(found))
                counts.append(list(found.values()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    return index


def search_shard(
    doc_ids: np.ndarray, sizes: np.ndarray, held: np.ndarray, gains: np.ndarray, queries: list[np.ndarray], k: int, best: list[list[tuple[int, int]]]
) -> None:
    """Merge the best ``k`` documents of a shard into ``best``, one list of (-score, doc_id) per query.

    ``held`` and ``gains`` list the documents' terms and what each adds to the
    score, ``sizes`` how many belong to each document. A query is its terms, the rarest first.
    """
    n_terms = int(held.max(initial=-1)) + 1
    order = np.argsort(held, kind="stable")
    places, gains = np.repeat(np.arange(len(doc_ids)), sizes)[order], gains[order]
    starts = np.searchsorted(held[order], np.arange(n_terms + 1))
    peaks = np.zeros(n_terms, np.int64)
    np.maximum.at(peaks, held[order], gains)
    for number, query in enumerate(queries):
        query = query[query < n_terms]
        query = query[peaks[query] > 0]
        if not len(query):
            continue
        to_come = np.cumsum(peaks[query][::-1])[::-1]
        sums = np.zeros(len(doc_ids), np.int64)
        to_beat = -best[number][-1][0] if len(best[number]) == k else 0
        held_open = None  # the accumulators, once no more are added
        for term, left in zip(query, to_come, strict=True):
            at = slice(starts[term], starts[term + 1])
            if held_open is None and left < max(to_beat, to_come[0] - left):  # else the k-th partial score cannot exceed it
                kth = max(to_beat, int(np.partition(sums, len(sums) - k)[len(sums) - k]) if len(sums) >= k else 0)
                if left < kth:
                    held_open = np.flatnonzero(sums)
            if held_open is None:
                sums[places[at]] += gains[at]
            elif len(held_open):
                where = np.minimum(np.searchsorted(places[at], held_open), at.stop - at.start - 1)
                met = places[at][where] == held_open
                sums[held_open[met]] += gains[at][where[met]]
        found = np.flatnonzero(sums)
        if len(found) > k:
            found = found[sums[found] >= np.partition(sums[found], len(found) - k)[len(found) - k]]
        merged = best[number] + [(-int(s), int(d)) for s, d in zip(sums[found], doc_ids[found], strict=True)]
        best[number] = sorted(merged)[:k]


def _search(numbers: list[int], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Maps index rows to the best ``k`` of the task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            held, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            # Python's integers, because length times number of documents may exceed 64 bits.
            norms = np.array([10 + 90 * n * n_docs // n_terms for n in batch["length"].to_pylist()], np.int64)
            gains = weights[held] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norms, sizes)))
            search_shard(batch["doc_id"].to_numpy(), sizes, held, gains, queries, k, best)
        rows = [(q, d, -s) for q, found in zip(numbers, best, strict=True) for s, d in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


def _answer_block(docs: DataFrame, asked: list[tuple[int, list[bytes]]], folder: str, k: int) -> DataFrame:
    """(query, doc_id, score): candidates for the best ``k`` of each of ``asked`` (number, terms)."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in asked for t in found}))}
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_index(vocabulary), INDEX_ROW).write.parquet(folder)
    index = spark.read.schema(INDEX_ROW).parquet(folder)
    n_docs, n_terms = index.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    rarest_first = lambda found: np.array(sorted((vocabulary[t] for t in found), key=lambda i: (holders[i], i)), np.int64)
    search = _search([n for n, _ in asked], [rarest_first(found) for _, found in asked], weights, n_docs, n_terms, k)
    return index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, ANSWER_ROW)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text)."""
    folder = new_run_dir(docs.sparkSession, "ranked-search")
    numbered = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().withColumn("query", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/queries")
    numbered = docs.sparkSession.read.parquet(f"{folder}/queries")
    numbered.select("query", "text").mapInArrow(_query_terms, "query long, terms array<binary>").write.parquet(f"{folder}/terms")
    found_terms = docs.sparkSession.read.parquet(f"{folder}/terms").where(F.size("terms") > 0)
    blocks = -(-(found_terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    answers = docs.sparkSession.createDataFrame([], ANSWER_ROW)
    for block in range(blocks):
        asked = found_terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).orderBy("query").collect()
        answers = answers.union(_answer_block(docs, [(r["query"], [bytes(t) for t in r["terms"]]) for r in asked], f"{folder}/index-{block}", k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best ``documents`` for the text of each ``benchmark`` item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
