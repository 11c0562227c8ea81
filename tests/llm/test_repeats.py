"""Repeated passages and byte strings against looking at every window."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import merging, passages, windows
from tests.llm.plain import HEX, all_words


def _passages(rows, width=35):
    texts = [all_words(t) for _, t in rows]
    count = {}
    for w in texts:
        for i in range(len(w) - width + 1):
            count[tuple(w[i:i + width])] = count.get(tuple(w[i:i + width]), 0) + 1
    for (doc, _), w in zip(rows, texts):
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - width + 1):
            if count[tuple(w[i:i + width])] > 1:
                gone[i:i + width] = True
        yield doc, len(w), int(gone.sum()), HEX(" ".join(x for x, g in zip(w, gone) if not g).encode())


def _bytes(rows, width=50):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i:i + width], doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if first[data[i:i + width]] < doc:
                gone[i:i + width] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]).sum())
        yield doc, len(data), int(gone.sum()), spans, HEX(np.frombuffer(data, np.uint8)[~gone].tobytes())


@pytest.fixture(scope="module")
def rows(documents, texts):
    """Also made-up texts that repeat a part of themselves or of each other."""
    line = " ".join(f"word{i}" for i in range(90))
    more = [line[:400] + " x " + line[:380], "be " * 36, "be " * 35, "a b c " * 20, "intro " + line[100:500], line, line, "é" * 49, "é" * 80, "é" * 26, "q" * 5000]
    extra = [(2 * 10**9 + i, t) for i, t in enumerate(more)]
    spark = documents.sparkSession
    return documents.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id bigint, text string")), texts + extra


def test_repeated_passages(rows):
    docs, texts = rows
    assert sorted(tuple(r) for r in passages.repeated_passages(docs).collect()) == sorted(_passages(texts))


def test_repeated_bytes(rows):
    docs, texts = rows
    assert sorted(tuple(r) for r in merging.repeated_bytes(docs).collect()) == sorted(_bytes(texts))


@pytest.fixture(scope="module")
def quoting(spark):
    """Made-up texts that quote one passage in surroundings of their own, some of them twice or in equal texts."""
    rng = np.random.default_rng(11)
    passage = " ".join(f"quoted{i}" for i in range(60))
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**9, n))
    texts = [f"{own(20)} {passage} {own(20)}" for _ in range(300)]
    texts += [f"{passage} {own(3)} {passage}", passage, passage, texts[0], own(50), None]
    rows = list(enumerate(texts))[::-1]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), rows


@pytest.mark.parametrize("common", [2, 100])
def test_a_passage_in_most_documents(quoting, common, monkeypatch):
    docs, texts = quoting
    monkeypatch.setattr(windows, "COMMON", common)
    assert sorted(tuple(r) for r in passages.repeated_passages(docs).collect()) == sorted(_passages(texts))
    assert sorted(tuple(r) for r in merging.repeated_bytes(docs).collect()) == sorted(_bytes(texts))


def test_odd_texts_with_common_leads(rows, monkeypatch):
    monkeypatch.setattr(windows, "COMMON", 1)
    test_repeated_passages(rows)
    test_repeated_bytes(rows)


@pytest.mark.parametrize("unit, later_only", [(passages.PASSAGE, False), (merging.STRING, True)])
def test_a_common_passage_spreads_over_tasks(quoting, unit, later_only):
    texts = [t for _, t in quoting[1] if t]
    ids = pa.array(np.random.default_rng(12).integers(-2**63, 2**63, len(texts)))
    found = pa.Table.from_batches(windows._leads(unit, later_only)(iter([pa.record_batch([ids, pa.array(texts)], ["body", "text"])]))).to_pandas()
    assert found.groupby("lead").size().max() >= 300 and found.groupby(["lead", "salt"]).size().max() == 1
    leads = np.unique(found.lead)
    asked = pa.record_batch([ids, ids, pa.array(texts), pa.array([leads] * len(texts), pa.list_(pa.int64()))], ["body", "id", "text", "leads"])
    share = {}
    for name, common in (("whole", leads[:0]), ("cut", leads)):
        sent = pa.Table.from_batches(windows._cut(unit, 50, common, later_only)(iter([asked]))).to_pandas()
        sent = sent[sent.piece.notna()]
        share[name] = sent.groupby("lead").size().max()
    assert share["whole"] >= 300 and share["cut"] <= 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert passages.repeated_passages(docs).count() == 0
    assert merging.repeated_bytes(docs).count() == 0


def test_index_counts():
    rng = np.random.default_rng(5)
    codes = np.append(rng.integers(1, 6, 500), 0)
    found = passages.FMIndex(codes, 4).repeated(codes, np.arange(4, 500), 4)
    held = [tuple(codes[i - 4:i]) for i in range(4, 500)]
    everywhere = [tuple(codes[i:i + 4]) for i in range(497)]
    assert found.tolist() == [everywhere.count(x) > 1 for x in held]


def test_merged_shards_order_repeated_strings():
    rng = np.random.default_rng(6)
    shards = [np.append(rng.integers(97, 99, n).astype(np.uint8), np.uint8(merging.END)) for n in (200, 1, 90)]
    data = np.concatenate(shards).tobytes()
    wanted = [p for p in range(len(data) - 6) if merging.END not in data[p:p + 6]]
    places, interval = merging.merged_intervals(shards, np.array(wanted), 6)
    every = [data[p:p + 6] for p in wanted]
    assert sorted(places) == [p for p, s in zip(wanted, every) if every.count(s) > 1]
    strings = [data[p:p + 6] for p in places]
    assert strings == sorted(strings)
    assert len(set(strings)) == len(set(interval)) == len(set(zip(strings, interval)))


def test_shuffle_files_go_with_the_step_that_wrote_them(spark):
    """Steps that follow need the disk; the driver may not collect garbage for hours."""
    import time

    from ledgerline.llm.columns import settled
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    kept = settled(spark.range(1000).repartition(3), "numbers")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert kept.count() == 1000
