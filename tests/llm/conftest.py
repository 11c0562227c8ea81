import pytest

from tests.llm.plain import LICENSE_TEXTS, ODD_TEXTS, PRIVATE_TEXTS


@pytest.fixture(scope="session")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def documents(spark, folder):
    """Stored documents, and made-up odd ones."""
    texts = ODD_TEXTS + PRIVATE_TEXTS + LICENSE_TEXTS
    extra = spark.createDataFrame([(10**9 + i, t, None, f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    return stored.select("doc_id", "text", "lang", "source", "n_chars").unionAll(extra)


@pytest.fixture(scope="session")
def texts(documents):
    return [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
