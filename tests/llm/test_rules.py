"""Quality rules, personal data, licences and encoding against plain Python."""

import os
import random
from math import comb

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe, licenses, pii, quality
from ledgerline.llm.columns import running_total
from ledgerline.llm.jobs import vocabulary_file
from tests.llm import plain


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_running_total(spark):
    rows = spark.range(1).select(*[running_total(F.array(*[F.lit(i).cast("bigint") for i in range(n)])).alias(f"c{n}") for n in (1, 3, 600)],
                                 running_total(F.array().cast("array<bigint>")).alias("c0")).first()
    for n in (0, 1, 3, 600):
        assert rows[f"c{n}"] == [i * (i + 1) // 2 for i in range(n)]


def test_quality_measures(spark, documents, texts, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality.quality_report(documents, labels)
    assert got.where("base_failed and kept").count() == 0
    assert _sorted(got.drop("kept").collect()) == _sorted((i, *plain.quality(t)) for i, t in texts)


def test_binomial_tail(spark):
    cases = [(0, 10, .2), (3, 50, .1), (0, 2000, .005), (7, 3000, .005)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, j) * p**j * (1 - p)**(n - j) for j in range(k + 1)), rel=1e-9)


def test_quality_cutoff_is_certified_only_with_enough_labels(spark):
    # Made up: good texts of distinct words, bad ones full of symbols.
    good = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    bad = lambda i: " ".join(f"w{i}#x{j}#$%" for j in range(60))
    for n, certified in ((100, False), (4000, True)):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x").alias("row")).join(
            spark.createDataFrame([(i, good(i) if i % 10 else bad(i)) for i in range(n)], "doc_id bigint, text string"), "doc_id")
        labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
        kept = quality.keep_good(docs, labels)
        assert kept.columns == docs.columns
        assert kept.count() == (n - n // 10 if certified else n)


def test_cutoffs_hold_on_documents_they_were_not_certified_on(spark, data_dir):
    """Learned from two thirds of the labels; the rest shows what good and bad documents they cost."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    measured = quality.measure(docs).persist()
    cutoffs = quality.certified_cutoffs(measured, labels.where("doc_id % 3 != 0")).persist()
    kept = quality.judge(measured, cutoffs).selectExpr("row.doc_id", "kept", "measures").where(~quality.fails_base(F.col("measures")))
    seen = dict(kept.join(labels.where("doc_id % 3 = 0"), "doc_id").groupBy("quality").agg(F.avg((~F.col("kept")).cast("int"))).collect())
    assert seen[1] <= quality.FALSE_REJECTION
    assert seen[0] > 0.1


def test_private_spans(documents, texts):
    got = pii.pii_report(documents)
    assert _sorted(got.drop("spans").collect()) == _sorted((i, *plain.private(t)) for i, t in texts)


def test_private_extras_and_redaction(spark):
    rows = [(i, t) for i, t in enumerate(plain.PRIVATE_TEXTS)]
    docs = spark.createDataFrame(rows, "row bigint, text string")
    text = {r.row: r.text for r in pii.redact(docs).collect()}
    assert text[12] == "<IBAN> and <IBAN> and GB83WEST12345698765432"
    assert text[13] == 'token = "<KEY>" and a448b0667399ff1a7e90'
    accounts = "IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB, BE68 5390 0754 7034 BIC, NO93 8601 1117 947, XX68 5390 0754 7034"
    only = pii.redact(spark.createDataFrame([(accounts,)], "text string")).first().text
    assert only == "IBAN <IBAN> BIC CAIXESBB, <IBAN> BIC, <IBAN>, XX68 5390 0754 7034"
    assert text[7] == "é🙂 <EMAIL> é🙂 <IP> 🙂"
    assert text[3] == "<CARD> or <CARD>, not 4034996732514676"


def test_license_names(documents, texts):
    got = licenses.license_report(documents)
    assert _sorted(got.drop("labels", "score").collect()) == _sorted((i, *plain.licenses(t)) for i, t in texts)


def test_license_notices(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(plain.LICENSE_TEXTS)], "doc_id bigint, text string")
    labels = {r.doc_id: r.labels for r in licenses.license_report(docs).collect()}
    more = {"CC BY-NC-SA 4.0": "", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "licensed under CC BY 4.0": "cc-by", "SPDX-License-Identifier: Apache-2.0": "apache",
            "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa", "SPDX-License-Identifier: none": "", "# SPDX-License-Identifier: MIT": "mit",
            "under the terms of the GNU Lesser General Public License": "gpl,lgpl", "under the terms of the GNU Affero General Public License": "agpl,gpl"}
    found = licenses.license_report(spark.createDataFrame([*enumerate(more)], "doc_id bigint, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == [*more.values()]
    assert labels[6] == "mit" and labels[7] == "cc-by-nc" and labels[8] == "" and labels[1] == "apache,gpl,mit"


@pytest.fixture(scope="module")
def tokenizer():
    """The same vocabulary in another library, whose results count."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding(documents, texts, tokenizer):
    got = bpe.encode_documents(documents, vocabulary_file())

    def expected(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return len(ids), plain.HEX(b"".join(i.to_bytes(4, "little") for i in ids)), plain.HEX(
            tokenizer.decode(ids, skip_special_tokens=False).encode())

    assert _sorted(got.collect()) == _sorted((i, *expected(t)) for i, t in texts)


def test_every_token_encodes_to_itself():
    """Then merging by rank and merging by a list of pairs come to the same codes."""
    vocabulary = bpe.load(vocabulary_file())
    for i in range(len(vocabulary.lengths) - 1):
        token = vocabulary.decode(np.array([i]))
        assert vocabulary._coder.encode_single_token(token) == i
        assert vocabulary._coder._encode_single_piece(token) == [i]


PARTS = st.sampled_from(["a", "the", "ing", "é", "日", "🙂", " ", "  ", "\n", "'s", "'", "12", "!!", "ab" * 20, "<|endoftext|>", "zz ", "\u00a0", "e\u0301", "\u2028", "qwx"])


@settings(max_examples=500, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.one_of(st.lists(PARTS, max_size=60).map("".join), st.text(max_size=80)), piece=st.integers(2, 40))
def test_encoding_in_pieces_changes_nothing(tokenizer, text, piece):
    text = text.encode("utf-8", "ignore").decode()
    assert bpe.encode(bpe.load(vocabulary_file()), text, piece).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_long_unbroken_text(tokenizer):
    rng = random.Random(1)
    text = "".join(rng.choice(["th", "an", "e", "ion", "Q", "ss"]) for _ in range(60_000))
    assert bpe.encode(bpe.load(vocabulary_file()), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
