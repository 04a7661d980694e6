"""Vector search, archives and url verdicts against brute-force versions."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from dayfold.llm import topk, urls, warc
from dayfold.session import scratch_path


def test_top_products_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)]) for i in range(300)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1e12] * 6), (904, [1.0, 2.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in topk.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, lists=3, block=64, query_block=4).collect()}
    usable = [(i, np.floor(256 * np.array(v)).astype(np.int64)) for i, v in rows if i < 300 or i == 903]
    want = set()
    for q, x in ((q, x) for q, x in usable if q % 50 == 0):
        best = sorted((-int(x @ y), i) for i, y in usable if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_a_repeated_query_has_each_match_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), *((i, [float(i)]) for i in range(1, 9))]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    got = topk.top_products(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, k, 9 - k, 9 - k) for k in range(1, 6)]


def test_few_or_no_vectors(spark):
    three = topk.whole_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r)[1:3] for r in topk.top_products(three, three.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert topk.top_products(three.limit(0), three.limit(0)).count() == 0


PAGES = [(i, f"http://h/{i}", f"<p>{'é' * (i % 7)}</p>" * (i % 7)) for i in range(90)] + [(200, None, None), (201, "a b\r\nX: y", "")]


def test_archives_read_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    names = []
    for _ in range(2):
        root = scratch_path(spark, "warc")
        manifest = warc.write_archives(pages, root, shard_bytes=1000, roll=600)
        names.append(sorted((r.name, r.records, r.bytes) for r in manifest.collect()))
        back = {r.page_id: r for r in warc.read_archives(manifest, root).collect()}
    assert names[0] == names[1] and len(names[0]) > 3
    first: dict[str, int] = {}
    for page, _, html in PAGES:
        payload, seen = (html or "").encode(), first.setdefault(html or "", page)
        got = back[page]
        assert got.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got.payload_bytes, got.record_type, got.refers_to) == (
            len(payload), "response" if seen == page else "revisit", None if seen == page else seen)
        assert got.payload is None if seen != page else bytes(got.payload) == payload


def test_no_pages_give_no_records(spark):
    root = scratch_path(spark, "warc")
    manifest = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), root)
    assert warc.read_archives(manifest, root).count() == 0


def test_url_parts_and_rules(spark):
    # Urls made up for the test.
    want = {
        "http://Example.COM/en/x?q": ("example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/1#x": ("a.net", "/fr/1", "net/fr/", "block"), "http://a.com": ("a.com", "", None, None),
        "x://É.net?a://b/c": ("É.net", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    rows = urls.apply_rules(urls.url_parts(spark.createDataFrame([(u,) for u in want], "url string")), urls.RULES)
    assert {r.url: (r.host, r.path, r.rule, r.ruled) for r in rows.collect()} == want


def test_url_model_on_held_out_urls(spark):
    rows = [(i, f"http://{'casino' if i % 2 else 'library'}{i}.org/{'win' if i % 2 else 'book'}/{i}") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    verdict = F.when(F.col("page_id") % 2 == 1, "block").otherwise("allow").alias("verdict")
    judged = urls.judge_urls(pages, [], pages.where("page_id < 200").select("url", verdict)).where("page_id >= 200")
    assert judged.where((F.col("verdict") == "block") == (F.col("page_id") % 2 == 1)).count() >= 195
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {"allow"}
