"""The pipeline from raw documents to token ids."""

import re

import corpus_pipeline as pipeline


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, [docs]
    for _, stage in pipeline.STAGES:
        seen.append(pipeline.settled(stage(spark, seen[-1], folder), "stage"))
    raw, good, single, clean, mixed, codes = seen
    assert all(d.columns == columns for d in (good, single, clean, mixed))
    assert raw.count() > good.count() > single.count() == clean.count() > 0
    assert not [r for r in clean.select("text").collect() if re.search(r"[a-z0-9.]+@mail\d\.example\.com", r.text)]
    assert codes.count() == mixed.count()
    assert all(len(r.ids) == r.n_tokens for r in codes.collect())


def test_copies_that_share_four_fifths_are_dropped(spark, folder):
    # Made up: the first two texts share 90 of 110 word sequences, the third 86 of 114 with the first.
    texts = [" ".join([f"w{i}" for i in range(104 - new)] + [f"{new}x{i}" for i in range(new)]) for new in (0, 10, 14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()) == [0, 2]


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
