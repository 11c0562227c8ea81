"""Near-duplicate documents and vectors against comparing all pairs."""

import math
import random

import numpy as np
import pytest

from ledgerline.llm import embeddings, minhash
from ledgerline.llm.components import connected
from tests.llm.plain import all_words


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 200)] + [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)] + [(700, 701 + i) for i in range(100)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = groups_of(links, {n for x in links for n in x if x[0] != x[1]})
    assert got == expected
    assert connected(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).count() == 0


def _shingles(text):
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = all_words(w)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _expected(texts, percent=85):
    sets = [_shingles(t) for _, t in texts]
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    links = set()
    for i, s in enumerate(sets):
        shared = {}
        for x in s:
            for j in holders[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        links |= {(i, j) for j, n in shared.items() if 100 * n >= percent * (len(s) + len(sets[j]) - n)}
    place = groups_of(links, range(len(sets)))
    least = {}
    for i, (doc, _) in enumerate(texts):
        least[place[i]] = min(doc, least.get(place[i], doc))
    return sorted((doc, len(sets[i]), least[place[i]], doc == least[place[i]]) for i, (doc, _) in enumerate(texts))


@pytest.mark.parametrize("block", [4000, 3])
def test_near_duplicates(documents, texts, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    got = sorted(tuple(r) for r in minhash.duplicate_report(documents).collect())
    assert got == _expected(texts)


@pytest.mark.parametrize("percent", [85, 80])
def test_one_document_of_each_group_stays(documents, texts, percent):
    kept = minhash.keep_one_of_each(documents, percent=percent)
    assert kept.columns == documents.columns
    expected = {doc for doc, _, _, keep in _expected(texts, percent) if keep}
    assert {r.doc_id for r in kept.select("doc_id").collect()} == expected


def test_sketch_fills_every_coordinate():
    for n in (1, 2, 60, 5000):
        values = np.arange(1, n + 1, dtype=np.uint64)
        assert (minhash.sketches(values, np.array([0, n])) != np.iinfo(np.uint64).max).all()


# Made up: vectors without a direction or with parts that are no numbers.
ODD_VECTORS = [(None, 1), ([], 1), ([0.0] * 64, 1), ([math.nan] + [1.0] * 63, 1), ([math.inf] * 64, 1), ([1.0] * 64, None), ([None] + [1.0] * 63, 1),
               ([1.0] * 64, 1), ([2.0] * 64, 1), ([1e30] * 64, 1), ([1.0] * 64, 2), ([1.0, 2.0], 1), ([1.0, 2.1], 1), ([1.0, 2.0], 1)]


def test_similar_vectors(spark, folder, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    monkeypatch.setattr(embeddings, "LEAF", 16)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").unionAll(spark.createDataFrame(
        [(10**9 + i, v, x) for i, (v, x) in enumerate(ODD_VECTORS)], "vec_id bigint, embedding array<float>, label int"))
    data = [(r.vec_id, r.embedding, r.label) for r in rows.collect()]
    good = [v is not None and x is not None and None not in v and all(map(math.isfinite, v)) and any(v) for _, v, x in data]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None for ok, (_, v, _) in zip(good, data)]
    links = [(i, j) for i in range(len(data)) if good[i] for j in range(i) if good[j] and data[i][2] == data[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93]
    place, count, least = groups_of(links, range(len(data))), [0] * len(data), {}
    for i, j in links:
        count[i] += 1
        count[j] += 1
    for i, row in enumerate(data):
        least[place[i]] = min(row[0], least.get(place[i], row[0]))
    expected = sorted((r[0], count[i], least[place[i]], r[0] == least[place[i]]) for i, r in enumerate(data))
    assert sorted(tuple(r) for r in embeddings.similarity_report(rows).collect()) == expected
