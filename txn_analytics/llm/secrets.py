"""Secret scan: credentials in texts, found through an inverted trigram index.

Each rule is a regular expression. Its syntax tree gives a Boolean trigram
query: alternatives, each a set of trigrams that any match must contain. The
index holds a posting (trigram, document) for each trigram that some rule asks
for. Joining the postings with the queries and counting intersects them; only
the documents that satisfy an alternative are searched with the expression.
Rules without mandatory trigrams are searched in every text.

Everything runs in Spark's built-in functions. Positions count code points,
ends are exclusive. Null texts count as empty and have no secrets; repeated rows
each get their own result; an empty table gives an empty result.
"""

from __future__ import annotations

import re._parser as regex_tree
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.lists import bind, running
from txn_analytics.llm.rows import broadcast_if_small, join_rows, text_rows
from txn_analytics.session import shared_root
from txn_analytics.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` whose group ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published token formats of common services, and private-key headers.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + TOKEN_RULES
GAP = "\0"
MAX_ALTERNATIVES = 64
# Character classes up to this size are written out as alternatives.
MAX_CLASS = 8
# Candidates up to this number are sent to the texts; beyond it both sides are shuffled.
MAX_BROADCAST_CANDIDATES = 200_000
# Characters per piece of a text that is being masked, so that only the pieces around a span are read for it.
PIECE = 4096


def _strings(tree) -> set[str]:
    """Texts one of which every match contains, in lower case; GAP stands for anything."""
    parts = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg).lower()}
        elif name == "IN" and len(arg) <= MAX_CLASS and all(str(kind) == "LITERAL" for kind, _ in arg):
            part = {chr(code).lower() for _, code in arg}
        elif name == "SUBPATTERN":
            part = _strings(arg[3])
        elif name == "BRANCH":
            part = set().union(*map(_strings, arg[1]))
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT", "MIN_REPEAT") and arg[0] > 0:
            part = {s + (GAP if arg[1] > 1 else "") for s in _strings(arg[2])}
        elif name == "MAX_REPEAT" and arg[1] == 1:
            part = {""} | _strings(arg[2])
        else:
            part = {GAP}
        longer = {a + b for a, b in product(parts, part)}
        # What was found so far still holds when the next part has too many forms.
        parts = longer if len(longer) <= MAX_ALTERNATIVES else {a + GAP for a in parts}
    return parts


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of trigrams, one of which every match of ``pattern`` contains whole; empty if there is none."""
    sets = {
        frozenset(run[i : i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
        for text in _strings(regex_tree.parse(pattern))
    }
    smallest = [s for s in sets if not any(other < s for other in sets)]
    return [] if frozenset() in sets else sorted(map(sorted, smallest))


def candidates(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """(doc_id, text_hash, kinds): the rules whose trigram query each row's text satisfies."""
    clauses = [(r.kind, i, t, len(ts)) for r in rules for i, ts in enumerate(trigram_query(r.pattern)) for t in ts]
    if not clauses:
        return None
    queries = rows.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    lower = F.lower("text")
    present = F.array_compact(F.array(*[F.when(lower.contains(t), F.lit(t)) for t in sorted({c[2] for c in clauses})]))
    postings = rows.select("doc_id", "text_hash", F.explode(F.array_distinct(present)).alias("trigram"))
    return (
        postings.join(F.broadcast(queries), "trigram")  # a few rows per rule
        .groupBy("doc_id", "text_hash", "kind", "clause", "needed")
        .agg(F.count_distinct("trigram").alias("met"))
        .where("met = needed")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("kind").alias("kinds"))
    )


SPANS = "array<struct<start:int,place:int,stop:int,kind:string>>"


def _matches(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as structs (start, kind's place, stop, kind)."""
    pattern = F.lit(rule.pattern)
    lengths = lambda group: F.transform(F.regexp_extract_all("text", pattern, F.lit(group)), F.length)
    gaps = F.transform(F.split("text", rule.pattern), F.length)
    # Each match with the gap before it; the gap after the last match stands alone.
    found = F.arrays_zip(gaps.alias("gap"), lengths(0).alias("size"), lengths(rule.group).alias("judged"))

    def span(m: Column, at: Column) -> Column:
        start = at + m["gap"]
        whole = F.struct(start.alias("start"), F.lit(order).alias("place"), (start + m["size"]).alias("stop"), F.lit(rule.kind).alias("kind"))
        return F.when(m["judged"] >= rule.min_length, whole)

    ends = lambda ms: running(F.transform(ms, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0))), lambda a, b: a + b)
    spans = F.array_compact(bind(found, lambda ms: F.zip_with(ms, ends(ms), span)))
    return F.when(F.col("text").rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def _scan(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per document row: ``row`` with its own columns, doc_id, text_hash, text and ``spans``."""
    rows = text_rows(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    indexed = candidates(rows, rules)
    if indexed is None:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    else:
        shared_root(docs.sparkSession)
        rows = join_rows(rows, broadcast_if_small(indexed.checkpoint(), MAX_BROADCAST_CANDIDATES))
    everywhere = {r.kind for r in rules if not trigram_query(r.pattern)}
    spans = [
        _matches(r, i) if r.kind in everywhere
        else F.when(F.array_contains("kinds", r.kind), _matches(r, i)).otherwise(F.array().cast(SPANS))
        for i, r in enumerate(rules)
    ]
    return rows.select("row", "doc_id", "text_hash", "text", F.array_sort(F.flatten(F.array(*spans))).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document row: doc_id, text_hash, text and ``spans``, its secrets by start and rule order."""
    return _scan(docs, rules).drop("row")


def _between(pieces: Column, start: Column, stop: Column) -> Column:
    """The characters from ``start`` to ``stop`` of a text given in pieces."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(stop / PIECE).cast("int")
    piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
    whole = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    apart = F.concat(F.substring(piece(first), start % PIECE + 1, F.lit(PIECE)), whole, F.substring(piece(last), F.lit(1), stop % PIECE))
    return F.when(first == last, F.substring(piece(first), start % PIECE + 1, stop - start)).otherwise(apart)


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``spans``, ordered by start, replaced; overlapping spans share one mask."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def masked(pieces: Column) -> Column:
        # The text between the end of all earlier spans and a span's start, then the mask.
        part = lambda s, at: F.when(s["start"] >= at, F.concat(_between(pieces, at, s["start"]), F.lit(mask))).otherwise(F.lit(""))
        parts = F.zip_with(spans, running(F.transform(spans, lambda s: s["stop"]), lambda a, b: F.greatest(a, b)), part)
        return F.concat(F.array_join(parts, ""), _between(pieces, F.array_max(F.transform(spans, lambda s: s["stop"])), F.size(pieces) * PIECE))

    return bind(pieces, masked)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts and columns unchanged."""
    text = F.when(F.size("spans") > 0, bind(F.col("spans"), lambda spans: _masked(F.col("text"), spans, mask))).otherwise(F.col("row.text")).alias("text")
    return _scan(docs, rules).select(*[text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents"))
    kinds = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
