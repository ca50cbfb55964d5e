"""Clusters, spelling variants and main texts of web pages against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventwide.llm import spelling
from eventwide.llm.clusters import cluster_vectors
from eventwide.llm.pages import content_model, main_texts
from eventwide.llm.queries import page_texts, spelling_forms, vector_clusters
from eventwide.llm.spelling import spelling_variants, word_counts


def plain_clusters(rows, clusters=16, rounds=3):
    """The same clusters from all distances, row by row."""
    kept = {k: [int(np.floor(64 * float(v))) for v in x] for k, x in rows if x is not None and len(x) == 64 and all(v is not None and np.isfinite(v) for v in x)}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in order[:clusters]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c, strict=True))
    nearest = lambda x: min(range(len(centroids)), key=lambda c: (far(x, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for x in kept.values():
            members.setdefault(nearest(x), []).append(x)
        centroids = [[sum(v) // len(v) for v in zip(*members[c], strict=True)] if c in members else centroids[c] for c in range(len(centroids))]
    return {k: (nearest(x), far(x, centroids[nearest(x)])) for k, x in kept.items()}


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 1, 64).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)]  # copies, so that centroids can tie
    rows += [(900, None), (901, [1.0] * 63), (902, [*[1.0] * 63, None]), (903, [*[1.0] * 63, float("nan")]), (904, [*[1.0] * 63, float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster", "'x' AS key")
    found = cluster_vectors(table).collect()
    want = plain_clusters(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    assert all(r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) for r in found)


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 64), (None, [2.0] * 64), (1, [1.0] * 64)], "vec_id long, embedding array<double>")
    found = cluster_vectors(few).collect()
    assert len(found) == 3 and {r.inertia for r in found} == {0}
    assert cluster_vectors(few.limit(0)).collect() == []


def plain_variants(docs, damaged):
    counts = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            run = run[: h % len(run)] + run[h % len(run) + 1 :] if h % damaged == 0 else run
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    edits = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return a in edits(b) if len(a) < len(b) else b in edits(a)

    forms = {}
    for w, n in counts.items():
        others = [(-counts[o], o) for o in counts if o != w and near(w, o)]
        best = min(others, default=(0, None))
        forms[w] = (len(others), best[1] if -best[0] >= 2 * n else None)
    found = set()
    for w, (n_near, form) in forms.items():
        root = w
        while forms[root][1]:
            root = forms[root][1]
        found.add((w, form, root, counts[w], n_near, counts[form] if form else None))
    return found


@pytest.mark.parametrize("block", [2048, 7])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = np.random.default_rng(2)
    stems = ["".join(rng.choice(list("abcé×"), rng.integers(4, 8))) for _ in range(60)]
    docs = [(i, " ".join(rng.choice(stems, 300)).title() + " AÉtude-étés xĀabcde ć zzcdx" + " zzcdy" * 3 + " zzcby" * 9) for i in range(12)]
    docs += [(50, None), (51, ""), (52, "é" * 3000 + " " + "b" * 70), (53, "é" * 3000 + "a " + "b" * 70), (54, ("é" * 3000 + " ") * 5 + "b" * 70 + " 123"), (55, ("é" * 3000 + "a ") * 5)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS word", "0 AS n")
    found = {tuple(r) for r in spelling_variants(table, damaged=13).collect()}
    assert found == plain_variants(docs, 13)
    assert sorted(word_counts(table.repartition(2), damaged=13, most=9).collect()) == sorted(word_counts(table, damaged=13).collect())
    assert any(form and root != form for _, form, root, *_ in found)
    assert spelling_variants(table.limit(0)).collect() == []
    alone = spark.createDataFrame([(1, "abcdef abcxyz " * 3)], "doc_id long, text string")  # they share a half, but aren't near
    assert {tuple(r) for r in spelling_variants(alone, damaged=10**9).collect()} == {(w, None, w, 3, 0, None) for w in ("abcdef", "abcxyz")}


#: Invented pages, each with the blocks of its main text.
PAGES = {
    "<html><body><div class=menu><a href=/>Home</a></div><div class='post'><h1>A title</h1><p>First paragraph of the story, with some length to it &amp; more.\n It goes on.<p>Second<br>one.<div class=comments>" + "<div><b>A reader</b><p>I think this is a fine story, and long enough to look like text.</p></div>" * 40 + "</div></div><div id=footer>All rights reserved.</div>": ["A title", "First paragraph of the story, with some length to it & more. It goes on.", "Second one."],
    "<body><header>Site</header><main><h1>T</h1><p>A.<aside>see also</aside><form><label>Mail</label><input><button>Go</button></form><p>B <table><tr><td>x<td>y</table></main><footer>f</footer>": ["T", "A.", "B", "x", "y"],
    "<div class='cookie-notice'><p>We use cookies to improve our services. Please accept them all.</p></div><div><div><h2>Story</h2><p>Something happened today in the town, say people who saw it. They were there.</p></div></div>": ["Story", "Something happened today in the town, say people who saw it. They were there."],
    "<article><p>One.<script>var t='</p>';</script><!-- <p>no --><ul><li>Two<li>Three</ul><pre>4 < 5</pre></article><nav><ul><li><a>Menu</a></ul></nav>": ["One.", "Two", "Three", "4 < 5"],
    "Just a line of text. &eacute;": ["Just a line of text. é"],
    "<div>" * 3000 + "<p>Deep down is a text that someone wrote long ago, and nobody read it since.</p>": ["Deep down is a text that someone wrote long ago, and nobody read it since."],
    "": [],
}


def test_main_texts_of_invented_pages(spark, sf001):
    model = content_model(spark.read.parquet(f"{sf001}/pages.parquet"))
    rows = [(i, html) for i, html in enumerate(PAGES)] + [(99, None), (99, None)]
    table = spark.createDataFrame(rows, "main_text long, html string")
    found = {r.row.main_text: r.main_text for r in main_texts(table, model).collect()}
    assert found == {99: ""} | {i: "\n\n".join(blocks) for i, blocks in enumerate(PAGES.values())}
    assert main_texts(table.limit(0), content_model(table.limit(0))).collect() == []


def test_results_over_whole_tables(spark, sf001):
    """The columns of the compact results, and that every page gives exactly what stands in its article."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = page_texts(spark, sf001)
    assert found.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    rows = found.collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.S).group(1)
        words = re.sub("&amp;", "&", re.sub("&quot;", '"', re.sub("<[^>]*>", " ", article))).split()
        assert r.text.split() == words and r.n_chars == len(r.text)
    vectors = vector_clusters(spark, sf001)
    assert vectors.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    given = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert {r.vec_id: (r.cluster, r.distance) for r in vectors.collect()} == plain_clusters(given)
    words = spelling_forms(spark, sf001)
    assert words.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {r.word: r.n for r in words.collect()} == {w: n for w, n in count_words(docs).items() if len(w) >= 5 and n >= 3}


def count_words(docs):
    counts = Counter()
    for key, text in docs:
        for run, n in Counter(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))).items():
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += n
    return counts
