"""Languages on held-out documents, and on texts without any."""

from zlib import crc32

import numpy as np
import pytest

from ledgerline.llm import language


def test_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    got = language.language_report(documents).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: crc32(str(i).encode()) % 5 == 0 for i in known}
    assert all(0 <= r.score <= 1 for r in got)
    checked = [r.lang_pred == known[r.doc_id] for r in got if r.held_out and known[r.doc_id]]
    assert len(checked) > 100 and np.mean(checked) > 0.95


# Made up: nothing to read, ties, a long text, and other scripts.
TEXTS = {None: "und", "": "und", "12 + 3 = 15": "und", "the old house": "en", "das alte Haus": "de", "das alte Haus " * 40_000: "de",
         "THE OLD HOUSE": "en", "😀 the house": "en"}


def test_odd_texts(spark):
    schema = "doc_id bigint, text string, lang string, id string, readable string"
    taught = [(1, "the old house is on the hill", "en", "", ""), (2, "das alte Haus ist auf dem Berg", "de", "", ""),
              (3, None, "fr", "", ""), (4, "un texte sans langue", None, "", "")]
    languages, model = language.learn(spark.createDataFrame(taught, schema))
    assert languages == ["de", "en"]
    asked = spark.createDataFrame([(i, t, None, "", "") for i, t in enumerate([*TEXTS, *TEXTS])], schema)
    got = sorted(language.predict(asked, languages, model).collect())
    assert [r.lang_pred for r in got] == [*TEXTS.values()] * 2
    assert all((r.score == 0) == (r.lang_pred == "und") for r in got)


def test_nothing_to_learn_or_to_read(spark):
    rows = spark.createDataFrame([(5, "some words", None)], "doc_id bigint, text string, lang string")
    assert [tuple(r) for r in language.language_report(rows).collect()] == [(5, crc32(b"5") % 5 == 0, "und", 0.0)]
    assert language.language_report(rows.limit(0)).count() == 0


def test_pieces_hold_every_group_once(monkeypatch):
    text = "Ein langer Satz, der in mehreren Stücken gelesen wird."
    whole = language.buckets(language.characters(text), 1 << 16)
    monkeypatch.setattr(language, "PIECE", 7)
    parts = np.concatenate([rows for rows, _ in language._pieces([text], 1 << 16)])
    assert np.array_equal(parts, whole)


@pytest.mark.parametrize("text, expected", [("A, b!", " a b "), ("", " "), ("7", " ")])
def test_characters(text, expected):
    assert language.characters(text).tobytes().decode("utf-32-le") == expected
