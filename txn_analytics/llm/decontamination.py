"""Benchmark decontamination: find benchmark passages in documents.

Every benchmark text is cut into windows of ``n`` consecutive words (a shorter
text is one window). The windows form a hash table keyed by one word trigram of
each window, the longest and so usually the rarest. The table is broadcast when
its row count is within a bound and joined by shuffle otherwise. Every word
position of every document probes it, and each hit is verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
case. Null and empty texts have no words and are never contaminated; repeated
rows each get their result; an empty benchmark matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.rows import ascii_lower, is_small, join_rows, text_rows
from txn_analytics.sources.tables import read_table

WINDOW_WORDS = 10
# Largest number of benchmark windows sent to every executor (about 200 bytes each).
MAX_BROADCAST_WINDOWS = 500_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANCHOR_WORDS = 3


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _anchor_key(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from position ``at``, in any letter case."""
    return F.xxhash64(*[F.lower(F.get(words, at + i)) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """One row per benchmark item and window: its words, its anchor's offset and size."""
    items = (
        benchmark.select("item_id", F.transform(split_words("text"), ascii_lower).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(n)))
    )
    windows = items.select(
        "item_id", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"), "words"
    ).select("item_id", "length", F.expr("slice(words, start, length)").alias("window")).distinct()
    size = F.least("length", F.lit(ANCHOR_WORDS))
    letters = lambda o: F.length(F.array_join(F.slice("window", o + 1, size), ""))
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.col("length") - size), lambda o: F.struct(letters(o), o.alias("offset"))))
    return windows.select(
        "item_id", "window", F.array_join("window", " ").alias("passage"), "length", best["offset"].alias("offset"), size.alias("anchor_size")
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Documents with benchmark windows: doc_id, text_hash, ``spans`` (word start and stop) and ``items``."""
    windows = benchmark_windows(benchmark, n)
    words = text_rows(docs).select("doc_id", "text_hash", split_words("text").alias("words"))
    places = words.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("place", "word"))
    found = None
    # At most three anchor sizes; shorter ones exist only for items of one or two words.
    for (size,) in windows.select("anchor_size").distinct().collect():
        table = windows.where(F.col("anchor_size") == size).withColumn("key", _anchor_key(F.col("window"), F.col("offset"), size)).drop("window")
        start = F.col("place") - F.col("offset")
        # Compared as a string: a lambda here would take the join out of generated code and copy the words at every place.
        passage = ascii_lower(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " "))
        keyed = places.withColumn("key", _anchor_key(F.col("words"), F.col("place"), size))
        if is_small(table, max_broadcast):
            candidates = keyed.join(F.broadcast(table), "key")
        else:
            # Only places are shuffled by key; the words come back once for each document with candidates.
            met = keyed.select("doc_id", "text_hash", "place", "key").join(table, "key").drop("key").distinct()
            candidates = join_rows(met, words, "inner")
        hits = candidates.where((start >= 0) & (passage == F.col("passage"))).select(
            "doc_id", "text_hash", "item_id", F.struct(start.alias("start"), (start + F.col("length")).alias("stop")).alias("span")
        )
        found = hits if found is None else found.union(hits)
    if found is None:
        return words.where("false").select(
            "doc_id", "text_hash", F.expr("array(struct(0 AS start, 0 AS stop))").alias("spans"), F.expr("array(0L)").alias("items")
        )
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    step = lambda acc, s: F.struct(
        (acc["total"] + F.greatest(s["stop"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("total"),
        F.greatest(s["stop"], acc["reach"]).alias("reach"),
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach")), step)["total"]


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: its words, the words inside benchmark windows and the items found."""
    rows = text_rows(docs).select("doc_id", "text_hash", F.size(split_words("text")).cast("long").alias("n_words"))
    return join_rows(rows, find_passages(docs, benchmark, n)).select(
        "doc_id",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hits = find_passages(docs, benchmark, n).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_hash"])
    return docs.join(hits, same, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """doc_id and text of every row, the words inside benchmark windows removed from the text."""
    words, gaps = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.split("text", WORD)
    hit = lambda i: F.exists("spans", lambda s: (s["start"] <= i) & (i < s["stop"]))
    kept = F.transform(gaps, lambda gap, i: F.concat(gap, F.when(hit(i), "").otherwise(F.coalesce(F.get(words, i), F.lit("")))))
    rows = join_rows(text_rows(docs), find_passages(docs, benchmark, n))
    return rows.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("text"))


def run_benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of ``documents``, with a digest of the items found."""
    report = contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
