"""Similarity join of documents on word n-grams, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. A partner of a set of n shingles then holds at
least T = ceil(threshold * n) of them. The join finds all links in four steps:

1. Inverted lists. Slices of the texts send their shingles to parts of the
   shingle space, 8 bytes each, where each shingle's documents are counted. Only
   shingles of more than one document come back; a document with fewer than T of
   them has no partner.
2. Rooms. With its rarest shingles first, a set shares one of its first
   n - T + 1 with every partner. Sets that share one go to the same room.
3. T-occurrence search in each room (DivideSkip): short inverted lists are merged
   by counting, the L longest are only probed by binary search for documents that
   already have T - L occurrences. Large rooms are split into blocks and searched
   block against block, so that no task holds more than two blocks.
4. Links become connected components.

Equal sets are one node throughout, so copies cost no pairs. Null and empty texts
have no shingles and no links; a text shorter than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.components import connected_components
from txn_analytics.llm.flat import mix, slices
from txn_analytics.llm.shingles import shingle_set, word_hashes
from txn_analytics.session import shared_root
from txn_analytics.sources.tables import read_table

SHINGLE_WORDS = 4
THRESHOLD_PERCENT = 85
# Characters of text per part of the shingle space; a part is one task's group.
PART_CHARS = 8_000_000
ROOM_BLOCK = 1000
# Weight of list length in the choice of long lists.
LONG_LISTS = 0.01
KEPT_BITS = np.uint64((1 << 48) - 1)


def _pack(tokens: np.ndarray) -> bytes:
    """48-bit values, 6 bytes each."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8").astype(np.uint64)


POSTINGS = "part long, slice long, tokens binary, owners binary, counts binary, ids binary, sets binary, sizes binary"
SETS = "doc_id string, set_id long, n_shingles long, shared binary, first array<long>"


def _post(n: int, parts: int):
    """Texts to postings: one row per slice and part, and one row with the slice's documents."""

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, number = TaskContext.get().partitionId(), 0
        for frame in frames:
            at = 0
            for texts in slices(frame["text"]):
                hashes, first = word_hashes([t.lower() for t in texts])
                sets = [shingle_set(hashes[a:b], n) for a, b in zip(first[:-1], first[1:], strict=True)]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                set_ids = np.array([int(mix(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                ids = frame["doc_id"].iloc[at : at + len(texts)]
                at += len(texts)
                names = "\n".join("" if i is None or i != i else str(i) for i in ids).encode()
                # Not made from the rows, because slices with equal rows are slices of their own.
                slice_id, about_part = (partition << 32) + number, (partition + number) % parts
                number += 1
                tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes).astype(np.uint16)
                part = ((tokens >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                found, begins = np.unique(part[order], return_index=True)
                rows = [
                    (int(p), slice_id, _pack(tokens[o] & KEPT_BITS), owners[o].tobytes(), None, None, None, None)
                    for p, o in zip(found, np.split(order, begins[1:]), strict=False)
                ]
                rows.append((about_part, slice_id, None, None, None, names, set_ids.tobytes(), sizes.tobytes()))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in POSTINGS.split(", ")])

    return post


def _count(frame: pd.DataFrame) -> pd.DataFrame:
    """Postings of one part: those whose shingle occurs in more than one document, with its count."""
    about_slices, frame = frame[frame["tokens"].isna()], frame[frame["tokens"].notna()]
    if frame.empty:
        return about_slices
    tokens = [_unpack(t) for t in frame["tokens"]]
    _, place, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    out, at = [], 0
    for (_, row), own in zip(frame.iterrows(), tokens, strict=True):
        count = counts[place[at : at + len(own)]]
        at += len(own)
        shared = count > 1
        if shared.any():
            owners = np.frombuffer(row["owners"], np.uint16)[shared]
            out.append((row["part"], row["slice"], _pack(own[shared]), owners.tobytes(), np.minimum(count[shared], 65535).astype(np.uint16).tobytes(), None, None, None))
    return pd.concat([about_slices, pd.DataFrame(out, columns=frame.columns)]) if out else about_slices


def _prefixes(percent: int):
    """One slice's shared postings to one row per document, with the rarest shingles a partner must share one of."""

    def prefixes(frame: pd.DataFrame) -> pd.DataFrame:
        about, frame = frame[frame["tokens"].isna()].iloc[0], frame[frame["tokens"].notna()]
        names, sizes = about["ids"].decode().split("\n"), np.frombuffer(about["sizes"], np.int64)
        # The part's number and 48 bits of the hash name a shingle.
        tokens = [mix(_unpack(t) + (np.uint64(p + 1) << np.uint64(48))) for t, p in zip(frame["tokens"], frame["part"], strict=True)]
        tokens = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
        owners = np.frombuffer(b"".join(frame["owners"]), np.uint16)
        counts = np.frombuffer(b"".join(frame["counts"]), np.uint16)
        order = np.lexsort((tokens, counts, owners))
        tokens, ends = tokens[order], np.cumsum(np.bincount(owners, minlength=len(names)))
        shared, first = [], []
        for n, end, held in zip(sizes, ends, np.diff(ends, prepend=0), strict=True):
            needed = -(-percent * n // 100)
            own = tokens[end - held : end] if n and held >= needed else tokens[:0]
            shared.append(np.sort(own).tobytes() if len(own) else None)
            first.append(own[: held - needed + 1].view(np.int64).tolist() if len(own) else [])
        return pd.DataFrame({"doc_id": [i or None for i in names], "set_id": np.frombuffer(about["sets"], np.int64), "n_shingles": sizes, "shared": shared, "first": first})

    return prefixes


def shingle_sets(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: its set's id and size, its shared shingles if it can have a partner, and the rarest of them."""
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, chars // PART_CHARS)
    # In a fixed order, so that a task that runs again cuts and numbers its slices as before.
    rows = docs.select(F.col("doc_id").cast("string"), "text").sortWithinPartitions("doc_id", "text")
    postings = rows.mapInPandas(_post(n, parts), POSTINGS)
    counted = postings.groupBy("part").applyInPandas(_count, POSTINGS)
    return counted.groupBy("slice").applyInPandas(_prefixes(percent), SETS).withColumn("doc_id", F.col("doc_id").cast("long"))


def search(index: list[np.ndarray], queries: list[np.ndarray], sizes: np.ndarray, query_sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set, the places in ``index`` of all sets that reach the similarity threshold."""
    owners = np.repeat(np.arange(len(index)), [len(s) for s in index])
    tokens = np.concatenate(index)
    order = np.argsort(tokens, kind="stable")
    owners, (tokens, begins) = owners[order], np.unique(tokens[order], return_index=True)
    ends = np.append(begins[1:], len(owners))
    for q, query in enumerate(queries):
        at = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
        at = at[tokens[at] == query]
        needed = -(-percent * int(query_sizes[q]) // 100)
        if len(at) < needed:
            continue
        at = at[np.argsort(ends[at] - begins[at], kind="stable")]
        longest = int(ends[at[-1]] - begins[at[-1]])
        n_long = min(needed - 1, int(needed / (LONG_LISTS * np.log2(longest + 1) * longest + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        counts = np.bincount(np.concatenate([owners[begins[t] : ends[t]] for t in short]), minlength=len(index))
        found = np.flatnonzero(counts >= needed - n_long)
        counts = counts[found]
        for t in long:
            own = owners[begins[t] : ends[t]]
            counts += own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found
        union = sizes[found] + query_sizes[q] - counts
        yield q, found[100 * counts >= percent * union]


def _links(percent: int):
    """Links between the two blocks of a unit, reduced to a spanning forest."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in frame["shared"]]
        ids, sizes = frame["set_id"].to_numpy(), frame["n_shingles"].to_numpy()
        rows, columns = (np.flatnonzero(frame["block"] == frame[side]) for side in ("low", "high"))
        parent = np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        out = []
        for q, found in search([sets[i] for i in rows], [sets[i] for i in columns], sizes[rows], sizes[columns], percent):
            for other in rows[found]:
                a, b = root(columns[q]), root(other)
                if a != b:
                    parent[a] = b
                    out.append((ids[columns[q]], ids[other]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return links


def similarity_links(sets: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(a, b): links between set ids that connect exactly the sets connected by similarity."""
    distinct = sets.where("shared IS NOT NULL").groupBy("set_id", "n_shingles").agg(F.first("shared").alias("shared"), F.first("first").alias("first"))
    # Shingles are nodes too; both are numbered by 64-bit hashes.
    meetings = distinct.select(F.col("set_id").alias("a"), F.explode("first").alias("b"))
    rooms = connected_components(meetings).withColumnRenamed("component", "room")
    members = distinct.drop("first").join(rooms, F.col("set_id") == F.col("node")).drop("node")
    blocks = members.groupBy("room").agg(F.count("*").alias("n")).where("n > 1").select(F.col("room").alias("r"), F.ceil(F.col("n") / ROOM_BLOCK).alias("blocks"))
    placed = members.join(blocks, F.col("room") == F.col("r")).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    units = units.select("set_id", "n_shingles", "shared", "room", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return units.groupBy("room", "low", "high").applyInPandas(_links(percent), "a long, b long")


def near_duplicate_classes(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id, the smallest id among the documents it is linked with."""
    shared_root(docs.sparkSession)
    sets = shingle_sets(docs, n, percent).checkpoint()
    components = connected_components(similarity_links(sets, percent))
    known = sets.drop("shared", "first").join(components, F.col("set_id") == F.col("node"), "left")
    known = known.withColumn("component", F.coalesce("component", "set_id")).drop("node")
    smallest = known.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest")).withColumnRenamed("component", "c")
    joined = known.join(smallest, (F.col("component") == F.col("c")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One document of each class of near copies, with all its columns.

    Rows are told apart by id and text together, so null ids and different texts
    under one id are documents of their own. Rows equal in both count as copies;
    apart from that, texts without words all stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    classes = near_duplicate_classes(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), n, percent)
    stays = F.first("component_id") == F.col("doc_id")
    copied = classes.groupBy("doc_id").agg(stays.alias("stays"), F.count("*").alias("copies")).where("copies > 1 OR NOT stays")
    copied = copied.withColumnRenamed("doc_id", "row_key").checkpoint()
    single = rows.join(copied, "row_key", "left_anti")
    # Only rows that repeat id and text are grouped, not the whole table.
    repeated = rows.join(copied.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all texts of ``documents``."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
