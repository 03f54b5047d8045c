"""Exact substring deduplication: remove passages that occur more than once.

A window is a run of ``WINDOW`` consecutive words. Every word covered by a window
that also begins anywhere else in the corpus is removed. The corpus is cut into
buckets of documents and searched through a compressed FM-index per shard:

1. Each window is named by the smallest hash among the 8-word runs in it, its
   anchor. Equal windows have equal anchors, so only stretches of text whose
   anchor occurs more than once can hold a repeated window.
2. Those stretches go to the shard of their anchor, equal ones of a bucket only
   once. Anchors with very many stretches are split further: their windows travel
   singly, to the shard of their own content.
3. Each shard indexes its distinct stretches and streams them through the index.
   Backward search yields the matching statistics, and windows inside matches of
   at least ``WINDOW`` words with two or more occurrences are reported.
4. The reports return to the buckets, where the words are removed.

Words are separated by ASCII white space and compared byte for byte. Null and
empty texts have no words; repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.flat import slices
from txn_analytics.llm.fm_index import FMIndex, repeated_windows
from txn_analytics.llm.near_duplicates import KEPT_BITS, _pack, _unpack
from txn_analytics.llm.shingles import rolling, span_hashes, word_hashes
from txn_analytics.sources.tables import read_table

WINDOW = 35
ANCHOR = 8
BUCKET_CHARS = 4_000_000
# Characters of corpus per shard of anchors and of the index.
SHARD_CHARS = 8_000_000
# Stretches of one anchor above which its windows are spread over all shards.
HOT_ANCHOR = 2000

ANCHORS = "shard long, bucket long, anchors binary, hot binary"
STRETCHES = "shard long, bucket long, keys binary, copies binary, lengths binary, words binary"
REPORTS = "bucket long, keys binary, found binary"
KEPT = "doc_id string, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _stretches(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, last window and anchor."""
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, np.zeros(0, np.uint64)
    runs = rolling(hashes, ANCHOR)
    at = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR + 1).argmin(axis=1)
    at += np.arange(len(at))
    end_of_text = np.repeat(first[1:], np.diff(first))[: len(at)]
    whole = np.flatnonzero(np.arange(len(at)) + window <= end_of_text)
    if not len(whole):
        return none, none, np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.diff(at[whole], prepend=-1))
    starts, lasts = whole[begins], whole[np.append(begins[1:], len(whole)) - 1]
    return starts, lasts, runs[at[starts]]


def _by_shard(shard: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    found, begins = np.unique(shard[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, begins[1:]), strict=False))


def _post_anchors(window: int, shards: int):
    def post(frame: pd.DataFrame) -> pd.DataFrame:
        anchors = [_stretches(*word_hashes(texts), window)[2] for texts in slices(frame["text"])]
        anchors = np.concatenate(anchors)
        bucket = frame["bucket"].iloc[0]
        rows = [(s, bucket, anchors[o].tobytes(), None) for s, o in _by_shard((anchors % np.uint64(shards)).astype(np.int64)) if len(o)]
        return pd.DataFrame(rows, columns=["shard", "bucket", "anchors", "hot"])

    return post


def _repeated_anchors(frame: pd.DataFrame) -> pd.DataFrame:
    """Per bucket its anchors that occur more than once, and whether they are hot."""
    own = [np.frombuffer(a, np.uint64) for a in frame["anchors"]]
    values, counts = np.unique(np.concatenate(own), return_counts=True)
    values, hot = values[counts > 1], counts[counts > 1] > HOT_ANCHOR
    rows = []
    for bucket, anchors in zip(frame["bucket"], own, strict=True):
        held = np.isin(values, anchors)
        rows.append((frame["shard"].iloc[0], bucket, values[held].tobytes(), hot[held].tobytes()))
    return pd.DataFrame(rows, columns=["shard", "bucket", "anchors", "hot"])


def _post_stretches(window: int, shards: int):
    def post(frame: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame([], columns=[c.split()[0] for c in STRETCHES.split(", ")])
        values = np.frombuffer(b"".join(repeated["anchors"]), np.uint64)
        if frame.empty or not len(values):
            return out
        order = np.argsort(values)
        values, hot = values[order], np.frombuffer(b"".join(repeated["hot"]), bool)[order]
        parts = []
        for texts in slices(frame["text"]):
            hashes, first = word_hashes(texts)
            starts, lasts, anchors = _stretches(hashes, first, window)
            place = np.minimum(np.searchsorted(values, anchors), len(values) - 1)
            known = values[place] == anchors
            starts, lasts, anchors, single = starts[known], lasts[known], anchors[known], hot[place[known]]
            widths = (lasts - starts + 1)[single]
            each = np.repeat(starts[single] - np.concatenate(([0], np.cumsum(widths)[:-1])), widths) + np.arange(widths.sum()) if single.any() else starts[:0]
            begins = np.concatenate((starts[~single], each))
            ends = np.concatenate((lasts[~single], each)) + window
            keys = span_hashes(hashes, begins, ends)
            shard = np.concatenate((anchors[~single], keys[len(begins) - len(each) :])) % np.uint64(shards)
            keys, at, copies = np.unique(keys, return_index=True, return_counts=True)
            lengths = (ends - begins)[at]
            words = np.repeat(begins[at] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
            parts.append((shard[at].astype(np.int64), keys, np.minimum(copies, 2).astype(np.uint8), lengths, hashes[words] & KEPT_BITS))
        shard, keys, copies, lengths, words = map(np.concatenate, zip(*parts, strict=True))
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        bucket, rows = frame["bucket"].iloc[0], []
        for s, o in _by_shard(shard):
            n = lengths[o]
            at = np.repeat(begins[o] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            rows.append((s, bucket, keys[o].tobytes(), copies[o].tobytes(), n.astype(np.uint8).tobytes(), _pack(words[at])))
        return pd.DataFrame(rows, columns=out.columns)

    return post


def _search_shard(window: int):
    """Index the distinct stretches of a shard and report, per bucket, their repeated windows."""

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(k, np.uint64) for k in frame["keys"]]
        keys, at, place = np.unique(np.concatenate(own), return_index=True, return_inverse=True)
        copies = np.bincount(place, np.frombuffer(b"".join(frame["copies"]), np.uint8))
        lengths = np.frombuffer(b"".join(frame["lengths"]), np.uint8).astype(np.int64)
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))[at]
        lengths = lengths[at]
        # A stretch with copies stands twice in the text, so that its windows occur twice.
        twice = np.flatnonzero(copies > 1)
        begins, sizes = np.concatenate((begins, begins[twice])), np.concatenate((lengths, lengths[twice]))
        targets = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        source = np.repeat(begins - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        goal = np.repeat(targets - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        names, symbols = np.unique(_unpack(b"".join(frame["words"]))[source], return_inverse=True)
        text = np.zeros(int((sizes + 1).sum()), np.int64)  # symbol 0 ends each stretch
        text[goal] = symbols + 1
        index = FMIndex(text, len(names) + 1, int(sizes.max()) + 1)
        found = repeated_windows(index, text, targets[: len(keys)], lengths, window)
        rows, done = [], 0
        for bucket, k in zip(frame["bucket"], own, strict=True):
            windows = found[place[done : done + len(k)]]
            done += len(k)
            if windows.any():
                rows.append((bucket, k[windows > 0].tobytes(), windows[windows > 0].tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "keys", "found"])

    return find


def _covered(hashes: np.ndarray, first: np.ndarray, keys: np.ndarray, found: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in a reported window."""
    change = np.zeros(len(hashes) + 1, np.int64)
    starts, lasts, _ = _stretches(hashes, first, window)
    if len(keys) and len(starts):
        whole = np.concatenate([np.arange(a, b + 1) for a, b in zip(starts, lasts, strict=True)])
        # Stretches as a whole, and single windows of hot anchors.
        for begins, ends in ((starts, lasts + window), (whole, whole + window)):
            names = span_hashes(hashes, begins, ends)
            place = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
            known = np.flatnonzero(keys[place] == names)
            for shift in range(window - ANCHOR + 1):
                hit = begins[known[(found[place[known]] >> np.uint64(shift)) & np.uint64(1) == 1]] + shift
                np.add.at(change, hit, 1)
                np.add.at(change, hit + window, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(window: int):
    def remove(frame: pd.DataFrame, reports: pd.DataFrame) -> pd.DataFrame:
        keys, found = np.frombuffer(b"".join(reports["keys"]), np.uint64), np.frombuffer(b"".join(reports["found"]), np.uint64)
        keys, at = np.unique(keys, return_index=True)
        found, rows, ids = found[at], [], iter(frame["doc_id"])
        for texts in slices(frame["text"]):
            hashes, first = word_hashes(texts)
            drop = _covered(hashes, first, keys, found, window)
            for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
                kept = b" ".join(compress(text.split(), ~drop[a:b]))
                rows.append((next(ids), b - a, int(drop[a:b].sum()), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in KEPT.split(", ")])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: doc_id, n_words, n_removed, the kept words as ``kept_text`` and their digest.

    ``window`` may be 9 to 71 words, so that a stretch's windows fit 64 bits.
    """
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets, shards = max(1, chars // BUCKET_CHARS), max(1, chars // SHARD_CHARS)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).alias("bucket")
    # All three uses of this grouping read one shuffle of the texts.
    texts = docs.select(F.col("doc_id").cast("string"), "text", bucket).groupBy("bucket")
    anchors = texts.applyInPandas(_post_anchors(window, shards), ANCHORS).groupBy("shard").applyInPandas(_repeated_anchors, ANCHORS)
    stretches = texts.cogroup(anchors.groupBy("bucket")).applyInPandas(_post_stretches(window, shards), STRETCHES)
    reports = stretches.groupBy("shard").applyInPandas(_search_shard(window), REPORTS)
    kept = texts.cogroup(reports.groupBy("bucket")).applyInPandas(_remove(window), KEPT)
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every text of ``documents`` without the passages that repeat, as counts and a digest of the kept words."""
    return remove_repeated_passages(read_table(spark, root, "documents")).drop("kept_text")
