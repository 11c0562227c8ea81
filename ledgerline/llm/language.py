"""The language of a text, by naive Bayes over hashed groups of characters.

A text is lower-cased, everything between its letters becomes one space, and
each group of one to ``LONGEST`` neighbouring characters is hashed to a bucket.
Buckets are counted per language over all labelled texts. The logarithms of
their shares form a matrix that is broadcast to score whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 4
BUCKETS = 1 << 16  # at most; a power of two
CELLS = 1 << 23  # buckets times languages at most, which bounds the matrix to 64 MB
SMOOTHING = 0.1  # added to every count
PIECE = 1 << 18  # characters hashed together
UNKNOWN = "und"
_SPACE = np.uint32(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter; read once in each process."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def characters(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one space between words and at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, _SPACE)
    return codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]


def buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """The bucket of every group of characters, first all that end at the first character, and so on.

    Groups that would begin before the text count as begun by spaces.
    """
    shift = np.uint64(64 - (size.bit_length() - 1))
    groups = np.zeros((len(codes), LONGEST), np.uint64)
    for length in range(LONGEST):
        before = np.concatenate([np.full(length, _SPACE), codes[:len(codes) - length]])[:len(codes)]
        groups[:, length] = (groups[:, length - 1] if length else np.uint64(0)) * np.uint64(0x110000 + 1) + before + np.uint64(1)
    return ((groups * _MIX) >> shift).astype(np.int64)


def _pieces(texts: Iterable[str], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of whole texts a piece at a time, and the number of the text that each row of them is from."""
    held, numbers, length = [], [], 0
    for number, text in enumerate(texts):
        codes = characters(text)
        for start in range(0, len(codes), PIECE):
            before = min(start, LONGEST - 1)
            rows = buckets(codes[start - before:start + PIECE], size)[before:]
            held.append(rows)
            numbers.append(np.full(len(rows), number))
            length += len(rows)
            if length >= PIECE:
                yield np.concatenate(held), np.concatenate(numbers)
                held, numbers, length = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(numbers)


def learn(texts: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and, for each bucket and language, the logarithm of its share.

    All rows with a text and a language count. The last row of the matrix holds
    the logarithms of the languages' shares of texts.
    """
    labelled = texts.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    known = {r.lang: r["count"] for r in sorted(labelled.groupBy("lang").count().collect())}
    size = BUCKETS
    while size > 2 and size * len(known) > CELLS:
        size //= 2
    place = {lang: i for i, lang in enumerate(known)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) * size, np.int64)
        for batch in batches:
            of_text = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for rows, numbers in _pieces((x.as_py() for x in batch.column("text")), size):
                np.add.at(total, (rows + of_text[numbers, None] * size).ravel(), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["cell", "total"])

    counted = labelled.mapInArrow(count, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    counts = np.full(len(known) * size, SMOOTHING)
    counts[counted["cell"].to_numpy()] += counted["total"].to_numpy()
    counts = counts.reshape(len(known), size).T
    shares = np.array(list(known.values()), float)
    return list(known), np.vstack([np.log(counts / counts.sum(axis=0)), np.log(shares / shares.sum())])


def scored(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """Logarithms of every text's probability in each language."""
    sums, columns = np.tile(model[-1], (len(texts), 1)), np.ascontiguousarray(model.T)
    for rows, numbers in _pieces((x.as_py() for x in texts), len(model) - 1):
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        for language, column in enumerate(columns):
            sums[numbers[first], language] += np.add.reduceat(column[rows].sum(axis=1), first)
    return sums


def predict(texts: DataFrame, languages: list[str], model: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, the likeliest language and that language's probability.

    Texts that are null, empty or without a letter, and all texts if no language
    was learned, are ``und`` with probability 0. Of equally likely languages the
    first in the alphabet is taken. Long texts are scored whole, a piece at a
    time. Repeated rows give repeated results; other columns are not read.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            best, likely = np.full(len(batch), len(languages)), np.zeros(len(batch))
            if readable.any():
                sums = scored(batch.column("text").filter(pa.array(readable)), shared.value)
                best[readable] = sums.argmax(axis=1)
                likely[readable] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(likely)], ["id", "lang_pred", "score"])

    readable: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return texts.select(F.col(key).alias("id"), F.col(text).alias("text"), readable.alias("readable")).mapInArrow(
        score, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", key)


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted languages; a fifth of the documents, chosen by the digest of their ids, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = predict(documents, *learn(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
