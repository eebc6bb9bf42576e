"""Operators that place rows: URL verdicts, shards and packed sequences."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import packing, sharding, urls


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.com/x?y=/en/", "a.com", "/x", "com/", "allow"),
    ("http://A.Example.COM/en/1#top", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/2", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
    ("https://x.net/fr/2", "x.net", "/fr/2", "net/fr/", "block"),
    ("https://x.net/frr/2", "x.net", "/frr/2", None, "allow"),
    ("https://planet/es/", "planet", "/es/", None, "allow"),
    ("http://a.com?q=://b.net/es/", "a.com", "", None, "allow"),
    ("no scheme/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, host string")
    found = urls.judge_urls(pages).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [(host, path, rule, verdict)]


def test_templates_extend_labels_to_like_pages(spark):
    rules = (urls.Rule("block", "shop.org", "/ad/1"), urls.Rule("allow", "shop.org", "/blog/"))
    rows = [(i, f"http://shop.org/ad/{i}") for i in range(100, 220)] + [(i, f"http://shop.org/blog/{i}") for i in range(50)]
    rows += [(i, f"http://shop.org/help/{i}") for i in range(300, 320)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).collect()
    verdicts = {r["page_id"]: r["verdict"] for r in found}
    assert len(found) == len(rows)
    assert verdicts[215] == "block"  # no rule fits it, but most pages of its template are blocked
    assert verdicts[7] == "allow" and verdicts[310] == "allow"


def test_templates_block_pages_without_a_rule(spark):
    """Invented pages: a shop of thin pages, a good site, and gambling hosts of two pages each."""
    good = "<p>" + "</p><p>".join(f"Part {i} tells of matters that nobody had heard before." for i in range(9)) + "</p>"
    rows = [(i, f"https://thin.org/offer/{i}", "<p>Buy now</p>") for i in range(20)]
    rows += [(i, f"https://thin.org/about/{i}", good) for i in range(100, 120)]
    rows += [(i, f"https://good{i // 2}.org/en/{i}", good) for i in range(200, 220)]
    rows += [(i, f"https://www.{'casino' if i % 4 < 2 else 'poker'}-{i // 2}.org/en/{i}", good) for i in range(300, 310)]
    rows += [(400, None, "<p>Buy now</p>")] * 20
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and {r["rule"] for r in found} == {None}
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {*range(20), *range(300, 310)}


def test_templates_tell_deep_paths_apart(spark):
    rules = (urls.Rule("block", "shop.org", "/a/b/c/d/ads/1"), urls.Rule("allow", "shop.org", "/a/b/c/d/news/1"))
    rows = [(i, f"http://shop.org/a/b/c/d/{'ads' if i % 2 else 'news'}/{i // 2}") for i in range(200, 480)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).collect()
    assert len(found) == len(rows)
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {i for i, _ in rows if i % 2}


@pytest.mark.parametrize("html, poor", [
    (None, None), ("", True), ("<script>" + "var text = 1; " * 50 + "</script>", True),
    ("<p>" + "</p><p>".join(f"Part {i} tells of matters that nobody had heard before." for i in range(9)), False),
    ("<p>" + "</p><p>".join("The same part tells of matters that nobody had heard." for i in range(9)), True),
    ("<p>" + " ".join(f"word{i}%%%***" for i in range(90)), True),
    ("<p>" + " ".join(f"word{i}" for i in range(90)) + " buy" * 20, True),
])
def test_poor_pages(spark, html, poor):
    page = spark.createDataFrame([(html,)], "html string")
    assert page.select(urls.is_poor(page["html"])).first()[0] is poor


def test_shards_hold_equal_bytes_without_gaps(make_docs, mixed_rows):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(1500)] + [(7, "same")] * 500 + [r for r in mixed_rows if len(r[1] or "") < 2000]
    found = sharding.shard_documents(make_docs(rows), 24, dimensions=("size", "found", "quality")).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in found:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(rows) and sorted(size) == list(range(24))
    assert max(size.values()) - min(size.values()) < 2500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_an_empty_table(make_docs):
    assert sharding.shard_documents(make_docs([(1, "x")]).limit(0), 24, dimensions=("size",)).count() == 0


def test_packing_places_every_token_once(make_docs, mixed_rows):
    docs = make_docs(mixed_rows)
    lengths = (64, 256, 1024)
    found = packing.pack_documents(docs, packing.byte_tokens(), lengths=lengths, pieces_per_task=70).collect()
    assert sum(r["length"] for r in found) == sum(len((t or "").encode()) + 1 for _, t in mixed_rows)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append(r)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert {r["capacity"] for r in pieces} == {min(c for c in lengths if c >= end)}


def test_each_piece_goes_where_it_fits_best():
    rng, lengths = np.random.default_rng(4), (64, 256, 1024)
    sizes = np.sort(np.minimum(rng.geometric(0.01, 600), 1024))[::-1]
    free = {}
    for size, sequence in zip(sizes.tolist(), packing.pack(sizes, lengths)[0].tolist()):
        room = [f for f in free.values() if f >= size]
        if room:
            assert free[sequence] == min(room)
        else:
            assert sequence not in free
            free[sequence] = min((c for c in lengths if c >= size), key=lambda c: packing.sequence_cost(c) / (
                size + packing.EXPECTED_FILL * (c - size)))
        free[sequence] -= size


def test_packing_fills_sequences(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(3000)) + 1).alias("n"))
    found = packing.pack_documents(docs, F.col("n"))
    full = found.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max("capacity").alias("room"))
    used, room = full.agg(F.sum("used"), F.sum("room")).first()
    assert used / room > 0.97


def test_packing_an_empty_table(make_docs):
    assert packing.pack_documents(make_docs([(1, "x")]).limit(0), packing.byte_tokens()).count() == 0
