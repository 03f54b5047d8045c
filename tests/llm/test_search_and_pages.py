"""Ranked search, hard negatives and page text on small made-up tables with odd rows."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txn_analytics.llm import hard_negatives, main_text, ranked_search
from txn_analytics.llm.dom import TEXT, parse
from txn_analytics.llm.page_layouts import FILL, labelled_layouts

DOCS = "doc_id long, text string, query string, score string, length int"


def brute_force_ranking(docs, queries, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t, *_ in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m, score = 10 + 90 * sum(c.values()) * n // total, 0
            for term in set(split(text)):
                df = sum(term in other for _, other in held)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [ranked_search.BLOCK_TERMS, 12])
def test_ranking_matches_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 50)
    draw = np.random.default_rng(3)
    word = lambda: f"w{int(draw.zipf(1.4)) % 300}"
    texts = [" ".join(word() for _ in range(int(draw.integers(1, 60)))) for _ in range(400)]
    texts += [None, "", " .,;", "É é Ünï W1 w1", texts[0], texts[0], "w1 " * 3000, "x" * 200 + " w1 w2"]
    rows = [(i, t, "q", "s", 0) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None), (5, texts[5], None, None, None)]
    asked = [(1, texts[2]), (2, "w1 w1 W2 unseen"), (3, None), (4, ""), (5, "unseen"), (6, "é ü"), (7, texts[9] + " w1 w2 w3 w4 w5")]
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    found = ranked_search.rank_documents(spark.createDataFrame(rows, DOCS).repartition(3), queries, 10)
    assert sorted(map(tuple, found.collect())) == brute_force_ranking(rows, asked, 10)


def test_ranking_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", "", "", 1)], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0


def test_no_accumulators_are_added_late():
    # The rare term decides: documents that hold only the common one stay out, yet the result is exact.
    held, gains = np.array([0, 1, 1, 1, 1]), np.array([100, 5, 5, 5, 5])
    best: list = [[]]
    ranked_search.search_shard(np.arange(4), np.array([2, 1, 1, 1]), held, gains, [np.array([0, 1])], 1, best)
    assert best == [[(-105, 0)]]


def brute_force_negatives(rows, anchor_ids, positives, negatives):
    clean = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v in rows
        if label is not None and i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in clean:
        if i not in anchor_ids:
            continue
        score = lambda w: sum(a * b for a, b in zip(v, w, strict=True))
        others = sorted((-score(w), j, other) for j, other, w in clean if j != i and len(w) == len(v))
        for s, p, _ in [o for o in others if o[2] == label][:positives]:
            fit = [(t, j) for t, j, other in others if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(i, p, rank, j, -s, -t) for rank, (t, j) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "leaf"), [(16_384, 256), (60, 8)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives.PackedTree.__init__, "__defaults__", (leaf,))
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 4)), [float(x) for x in draw.normal(size=6)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[7][2]) for i in range(40)]  # one vector under many ids and labels
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, []), (403, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (404, 1, [math.nan] * 6), (405, 1, [math.inf] * 6), (None, 1, rows[0][2])]
    rows += [(406, 2, [0.0] * 6), (407, 1, [1.0, 2.0]), (408, 1, [1.0, 1.0]), (409, 2, [1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, width string")
    anchors = F.col("vec_id").isNull() | (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 398)
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where(anchors), block=block)
    chosen = {r[0] for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] > 398)}
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(rows, chosen, 5, 10)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_tree_skips_boxes_out_of_reach(monkeypatch):
    points = np.repeat(np.arange(64.0)[:, None], 2, axis=1)
    tree = hard_negatives.PackedTree(np.arange(64), np.zeros(64, np.int64), points, leaf=4)
    opened, scores = [], tree.scores
    monkeypatch.setattr(tree, "scores", lambda box, anchor: (opened.append(box), scores(box, anchor))[1])
    assert tree.search(-1, np.array([1.0, 1.0]), 0, True, [(40, 60)], 2) == [[(-60, 30), (-58, 29)]]
    assert len(opened) <= 2


# Layouts that are not among the training examples; the main text is in capitals.
PAGES = (
    "<body><header><a href=/>site</a><p>small words here.</p></header><article><h1>{T}</h1><p>{P}<p>{P}</article><aside><p>{p}</p></aside><footer>{p}</footer></body>",
    "<div id=top-nav><a href=/a>x</a><a href=/b>y</a></div><article class=entry><h1>{T}</h1><p>{P}</p><div class=sponsor-box><p>{p}</p></div><p>{T}</p></article><div id=comments><p>{p}</p><p>{p}</p></div>",
    "<main><h1>{T}</h1><p>{P}</p><ul><li>{T}<li>{P}</ul><form><p>{p}</p><input><button>go</button></form><p>{P}</p></main><div class='cookie-banner'>{p}</div>",
    "<article><h2>{T}</h2><p>{P}</p><section class='reader-comments'><div><b>name</b><p>{p}</p></div></section></article><div class=sidebar><p>{p}</p></div>",
)


def test_main_text_of_unseen_layouts():
    layouts = list(map(parse, labelled_layouts()))
    weights = main_text.fit([(main_text.Forest(layouts), np.concatenate(list(map(main_text.given_labels, layouts))), 1.0)])
    small = FILL["P"].format("it").lower()
    pages = [p.replace("{P}", small.upper()).replace("{T}", "A TITLE").replace("{p}", small) for p in PAGES]
    for page, text in zip(pages, main_text.main_texts(iter(pages), weights), strict=True):
        assert text == "\n\n".join(" ".join(t.split()) for t in re.findall(r">([A-Z][^<a-z]+)", page))


def test_marginals_match_enumeration():
    forest = main_text.Forest([parse("<article><p>One.</p><div class=ad>Two</div></article>")])
    weights = np.random.default_rng(1).normal(size=main_text.N_FEATURES + 2 * main_text.N_EDGE)
    n = len(forest.parent)
    own = forest.features @ weights[: main_text.N_FEATURES]
    rise, fall = (forest.edges @ w for w in np.split(weights[main_text.N_FEATURES :], 2))
    total, content = 0.0, np.zeros(n)
    for state in np.ndindex(*[2] * n):
        s = np.array(state)
        above = s[forest.parent[1:]]
        p = math.exp(s @ own + ((1 - above) * s[1:]) @ rise[1:] + (above * (1 - s[1:])) @ fall[1:])
        total, content = total + p, content + p * s
    assert np.allclose(main_text.marginals(forest, weights)[0], content / total)


def test_markup_is_read_like_browsers_do():
    texts = lambda markup: [t for tag, t in zip(parse(markup).tags, parse(markup).texts, strict=True) if tag == TEXT]
    assert texts("<p>a &amp;amp; b&nbsp;\n c<br>d<p><b>e</b>f<i>g</p>h") == ["a &amp; b c d", "efg", "h"]
    assert texts("<script>var t='</p>x';</script>1 < 2<!-- no --><style>p{}</style> <title>t</title>yes<!-- open") == ["1 < 2 yes"]
    assert texts("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><table><tr><td>f<td>g<tr><td>h</table>") == list("abcdefgh")
    assert texts("<p class=it's>a</p><p title='>'>b</p></div></p>c<p hidden") == ["a", "b", "c"]
    assert texts(None) == texts("") == texts("<div></div>") == []
    assert len(parse("<div>" * 20_000 + "x" + "</b></div></p>" * 20_000).tags) == 20_002


def test_pages_of_a_table(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    odd = spark.createDataFrame([(-1, "u", None), (-2, None, ""), (-3, "u", "<p"), (-3, "u", "<p")], "page_id long, url string, html string")
    pages = pages.unionByName(odd).withColumn("label", F.lit("x"))
    found = main_text.extract_main_text(pages, main_text.fit_content_model(pages), "main").collect()
    assert len(found) == pages.count() and found[0]["label"] == "x"
    for row in found:
        article = re.search("<article>(.*?)</article>", row["html"] or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article[1].replace("<br>", " ")) if article else []
        plain = [" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in blocks]
        assert row["main"] == "\n\n".join(b for b in plain if b)
    assert main_text.extract_main_text(pages.limit(0), main_text.fit_content_model(pages.limit(0))).count() == 0
