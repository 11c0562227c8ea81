"""Source mixing and URL filters against plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, urls
from tests.llm.plain import all_words


def _targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, spare = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        shares = {s: spare * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if shares[s] > 2 * sizes[s]]
        if not full:
            return target | shares
        for s in full:
            target[s] = 2 * sizes[s]
            spare -= target[s]
            open_.remove(s)
    return target


def test_mix_meets_targets(documents, texts):
    sources = [r.source for r in documents.select("source").collect()]
    sizes, longest = defaultdict(int), defaultdict(int)
    for source, (_, text) in zip(sources, texts):
        n = len(all_words(text))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    got = mixing.mix_report(documents).join(documents.select("doc_id", "source").distinct(), "doc_id")
    target = _targets(sizes)
    rows = mixing.mix_report(documents).collect()
    assert len(rows) == len(texts)
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((i, len(all_words(t))) for i, t in texts)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    taken = defaultdict(int)
    by_target = {(sizes[s], round(t, 4)): s for s, t in target.items()}
    for r in rows:
        source = by_target[r.source_size, round(r.target, 4)]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)
    assert got.count() >= len(texts)


def test_mix_repeats_rows_as_reported(documents):
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    n = lambda df: df.agg(F.sum("n")).first()[0]
    words = mixed.select(F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).alias("n")).where("n > 1")
    assert n(words) == pytest.approx(n(mixing.mix_report(documents).select(F.col("taken").alias("n"))), rel=0.01)


def test_mix_of_nothing(spark, documents):
    assert mixing.mix(documents.limit(0)).count() == 0
    assert mixing.mix_report(documents.select("doc_id", F.lit(None).cast("string").alias("text"), "source")).agg(F.sum("taken")).first()[0] == 0


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]


def _rule(host, path):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"]
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


# Made-up addresses of odd shape.
ODD_URLS = [None, "", "no scheme/en/", "http://", "http://EXAMPLE.com/en/a", "https://www.example.com/en/x", "x://a.www.example.com/en/?q://b/c", "http://badexample.com/en/1",
            "http://com/", "http://com", "http://a.net/es/1#x", "http://a.net?x=/es/", "http://É.net/fr/\n/x", "://a.net/fr/", "http://a.b/1/2/3/4/5/6/7"]


def test_url_rules(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").unionAll(
        spark.createDataFrame([(10**9 + i, u) for i, u in enumerate(ODD_URLS)], "page_id bigint, url string"))
    got = sorted((r.page_id, r.host, r.path, r.rule or "") for r in urls.url_report(pages, spark.createDataFrame([], "page_id bigint, bad boolean")).collect())
    assert got == sorted((r.page_id, *_parts(r.url), _rule(*_parts(r.url)) or "") for r in pages.collect())


def test_bad_templates_are_blocked(spark):
    # Made up: on one host, numbered pages below /ads/ are bad and those below /news/ good.
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://host.org/"), F.when(F.col("id") % 2 == 0, "ads/").otherwise("news/"), F.col("id")).alias("url"))
    labels = pages.where("page_id % 3 = 0").select("page_id", (F.col("page_id") % 2 == 0).alias("bad"))
    got = urls.url_report(pages, labels)
    assert {(r.template, r.verdict) for r in got.select("template", "verdict").distinct().collect()} == {("/ads/*", "block"), ("/news/*", "allow")}


def test_pages_without_labels_share_the_verdict_of_their_branch(spark):
    # Made up: small branches, one bad, one good, and one with a single label, which is too little to block it.
    branches = {"host.org/ads/": (12, 8, True), "host.org/news/": (19, 16, False), "other.org/one/": (5, 1, True)}
    rows = [(f"http://{place}{i}", bad if i < labelled else None) for place, (n, labelled, bad) in branches.items() for i in range(n)]
    rows.append(("http://host.org/ads/old/1", None))
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id bigint, url string, bad boolean")
    got = urls.url_report(pages.select("page_id", "url"), pages.where("bad is not null").select("page_id", "bad")).collect()
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in got} == {("host.org", "ads", "block"), ("host.org", "news", "allow"), ("other.org", "one", "allow")}


def test_branches_are_told_apart_at_any_depth(spark):
    # Made up: pages that differ from the sixth segment on, bad below /ads/ and good below /news/.
    pages = spark.range(120).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://host.org/a/b/c/d/e/"), F.when(F.col("id") % 2 == 0, "ads/").otherwise("news/"), F.col("id")).alias("url"))
    got = urls.url_report(pages, pages.select("page_id", (F.col("page_id") % 2 == 0).alias("bad")))
    assert {(r.template, r.verdict) for r in got.select("template", "verdict").distinct().collect()} == {("/a/b/c/d/e/ads/*", "block"), ("/a/b/c/d/e/news/*", "allow")}
