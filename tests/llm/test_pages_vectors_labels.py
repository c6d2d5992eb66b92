"""Page text, vector searches and toxicity against brute force, known pages and held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from casewise.llm import nearest, pages, toxicity, vector_graph
from casewise.llm.components import connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string, component_id string"


@pytest.fixture(scope="module")
def odd(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 8))
    rows = [(int(i), (base[i % 40] + random.normal(size=8) * 0.08).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, base[0].tolist(), 1) for i in range(5)] + [(300, base[0].tolist(), 1)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [1.0, None] * 4, 1), (403, [float("nan")] * 8, 1), (404, [float("inf")] * 8, 1)]
    rows += [(405, base[1].tolist(), None), (406, [], 1), (450, [-1e3] * 8, 2)]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def finite(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v)


def true_links(rows, least):
    """Rows that each row links with, by comparing all of them."""
    links = []
    for i, r in enumerate(rows):
        own = set()
        if r.label is not None and finite(r.embedding) and any(r.embedding):
            a = np.array(r.embedding, float)
            for j, o in enumerate(rows):
                if j != i and o.label == r.label and finite(o.embedding) and any(o.embedding):
                    b = np.array(o.embedding, float)
                    if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                        own.add(j)
        links.append(own)
    return links


@pytest.mark.parametrize("shard", [500, 30])
def test_vector_links(spark, odd, monkeypatch, shard):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", shard)
    rows = odd.select("vec_id", "embedding", "label").collect()
    links = true_links(rows, 0.93)
    found = vector_graph.near_duplicate_vectors(odd).collect()
    assert sorted(r.vec_id for r in found) == sorted(r.vec_id for r in rows)
    total = sum(map(len, links))
    assert 0.95 * total <= sum(r.n_links for r in found) <= total
    if shard == 500:
        assert sorted((r.vec_id, r.n_links) for r in found) == sorted((r.vec_id, len(own)) for r, own in zip(rows, links))
        group = list(range(len(rows)))
        for _ in rows:
            group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
        least = {}
        for i, r in enumerate(rows):
            least[group[i]] = min(least.get(group[i], r.vec_id), r.vec_id)
        assert {r.vec_id: r.component_id for r in found} == {r.vec_id: least[group[i]] for i, r in enumerate(rows)}
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_a_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    """The sample has few centres, as in a large table, and several of them lie in the group."""
    monkeypatch.setattr(vector_graph, "CENTRE_SAMPLE", 40)
    monkeypatch.setattr(vector_graph, "_audit", lambda *_: 1.0)
    random = np.random.default_rng(6)
    copies = random.normal(size=64) + 0.2 * random.normal(size=(3000, 64))
    vectors = np.concatenate([copies, random.normal(size=(5000, 64))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (units @ units.T >= 0.93).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_graph.near_duplicate_vectors(df).collect()}
    assert all(found[i] <= n for i, n in enumerate(true.tolist()))
    assert sum(found.values()) >= 0.95 * true.sum() > 1_000_000


def test_vector_links_of_an_empty_table(spark):
    assert vector_graph.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains(spark):
    random = np.random.default_rng(5)
    names = random.permutation(400).tolist()
    chains = [(names[i], names[i + 1]) for i in range(399) if i % 100 != 99] + [(7, 7), (None, 3)]
    links = spark.createDataFrame(chains, "a bigint, b bigint").repartition(7)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: min(names[i // 100 * 100:i // 100 * 100 + 100]) for i, n in enumerate(names)}


def test_top_neighbours(spark, odd, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(nearest, "STEP_ROWS", 8)
    vectors = {r.vec_id: [math.floor(256 * float(x)) for x in r.embedding] for r in odd.collect() if finite(r.embedding)}
    given = spark.createDataFrame([*vectors.items(), next(iter(vectors.items()))], "vec_id bigint, vector array<bigint>")
    found = nearest.top_inner_products(given, given.where("vec_id % 20 = 0"), 5).collect()
    expected = []
    for q in vectors:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert nearest.top_inner_products(given.limit(0), given.limit(0), 5).count() == 0


#: Pages made up for the test, with the main text of each.
PAGES = {
    None: "",
    "": "",
    "<p>": "",
    "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    "<div class=\"ad\">Buy it now for the best price of all.</div><article><h1>The &amp; title</h1><p><b>One\n two<br>three<p>Ok.<p>a &lt;b&gt; &eacute;</p>"
    "<aside>See also this.</aside><script>var t='</p>';</script><section class='comments'><p>I was first to say that.</p></section></article>"
    "<footer>&copy; me</footer></body></html>": "The & title\n\nOne two three\n\nOk.\n\na <b> é",
    "<article><p>Cut off &amp": "Cut off &",
    "<div><a href='/a'>One</a> <a href='/b'>Two</a></div><div>" + "this is the text of a page that does not say where it is and has to be told by its words " * 2
    + "</div><div>So it is.</div><form><p>Your name</p></form><p><a href='/c'>All about the other pages of this site</a></p>":
    ("this is the text of a page that does not say where it is and has to be told by its words " * 2).strip() + "\n\nSo it is.",
}


#: Made up for the test: text that is long enough to be told by its words.
PROSE = ("it is the text of a page that has to be told by its words and not by what is around it " * 2).strip()


def test_text_outside_and_links_inside_an_article():
    teaser = "<article><h2><a href='/t'>A teaser</a></h2><p>Read it.</p><ul><li><a href='/u'>Another page</a></li></ul></article>"
    assert pages.main_text(f"{teaser}<div>{PROSE}</div><p>{PROSE}</p>") == f"A teaser\n\nRead it.\n\n{PROSE}\n\n{PROSE}"


@pytest.mark.parametrize("around", [
    "body class='right-sidebar'", "body class='sidebar'", "div class='has-sidebar'", "body class='overflow-hidden'", "div class='widget'", "div id=search",
])
def test_names_around_an_article_do_not_hide_it(around):
    end = f"</{around.split()[0]}>"
    comments = "<div class='comments'><article><p>I was first.</p></article></div>"
    assert pages.main_text(f"<{around}><article><p>Short text.</p></article>{comments}{end}") == "Short text."


def test_hidden_parts():
    assert pages.main_text(f"<div class='overflow-hidden'><p>{PROSE}</p></div><div hidden><p>{PROSE}</p></div><p style='display: none'>{PROSE}</p>") == PROSE
    assert pages.main_text("<article><p>One <span class='ad'>buy <span>it</span> now</span> two</p></article>") == "One\n\ntwo"


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_main_text(page):
    assert pages.main_text(page) == PAGES[page]


def test_words_find_the_text_where_no_element_names_it(spark, sf001):
    kept = total = 0
    for row in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect():
        named = [b.text for b in pages.main_blocks(pages.blocks(row.html))]
        plain = [b.text for b in pages.main_blocks(pages.blocks(re.sub(r"(</?)article\b", r"\1div", row.html)))]
        total += len(named)
        kept += sum((Counter(named) & Counter(plain)).values())
        assert not Counter(plain) - Counter(named)
    assert kept >= 0.95 * total > 0


def test_page_table(spark, sf0001):
    found = pages.page_text(spark, sf0001).collect()
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    assert len(found) == len(html)
    for r in found:
        assert r.n_chars == len(r.text) > 0 and "<" not in r.text and "©" not in r.text
        assert r.text.count("\n\n") == html[r.page_id].count("<p>")


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = toxicity.toxicity(spark, sf001).collect()
    assert len(found) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held = [(labels[r.doc_id], r.predicted) for r in found if r.held_out and r.doc_id in labels]
    toxic = [p for y, p in held if y]
    assert sum(toxic) >= 0.6 * len(toxic)  # some toxic labels belong to texts without any sign of it
    assert sum(p for y, p in held if not y) <= 0.02 * len(held)


def test_toxicity_without_usable_labels():
    model = toxicity.fit([], [])
    assert model.score(b"any text") == model.score(None) == 0
    only = toxicity.fit([b"a text", None, b""] * 5, [0] * 15)
    assert 0 <= only.score(b"a text") < 0.7


def test_toxicity_of_documents_with_a_column_of_that_name(spark):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(i, "a fine day" if i % 2 else "you moron", 5) for i in range(60)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_on_sample(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as toxic"))
    assert model.score(b"what a moron") > model.score(b"what a day")
