"""Licence detection by rare words and where they stand.

Of each licence notice the words that the fewest documents hold are looked up
in a document. Where they all stand as far apart as in the notice, its key
phrase is verified word for word. Plain mentions by name are found as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARE_WORDS = 3
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names that count wherever their words stand together, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A passage of a licence notice in plain words, and the phrase in it that must be there.

    Words among ``parts`` that follow the passage one after another belong to the label.
    """

    label: str
    text: str
    phrase: str
    parts: tuple[str, ...] = ()


CREATIVE = ("nc", "sa", "nd")  # what a Creative Commons licence can ask for beside attribution
MOST_PARTS = 4
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "under the terms of the gnu"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("cc-by", "licensed under cc by", "cc by", CREATIVE),
    # Identifiers such as Apache-2.0 or CC-BY-SA-4.0, of which the version is no part of the label.
    Notice("", "spdx license identifier", "spdx license identifier",
           ("mit", "apache", "gpl", "lgpl", "agpl", "bsd", "isc", "mpl", "epl", "zlib", "unlicense", "cc0", "cc", "by", *CREATIVE)),
)
VOCABULARY = sorted({w for n in NOTICES for w in n.text.split()})


def license_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.regexp_replace(lower, f"^{NOT_WORDS}|{NOT_WORDS}$", ""), NOT_WORDS)


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row")).select("row", license_words(F.col("row")[text]).alias("w"))
    return rows.select("row", F.when(F.get("w", F.lit(0)) == "", F.array().cast("array<string>")).otherwise(F.col("w")).alias("w"))


def rare_words(docs: DataFrame, text: str = "text") -> dict[Notice, list[tuple[str, int]]]:
    """Per notice its rarest words over all documents, with their places in it.

    Counts come back for the notices' own vocabulary only. Words that stand
    twice in a notice have no single place there and are left out.
    """
    known = F.array(*[F.lit(w) for w in VOCABULARY])
    counted = _with_words(docs, text).select(F.explode(F.array_intersect("w", known)).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counted.collect()}
    chosen = {}
    for notice in NOTICES:
        listed = notice.text.split()
        single = [(w, i) for i, w in enumerate(listed) if listed.count(w) == 1]
        chosen[notice] = sorted(single, key=lambda x: (frequency.get(x[0], 0), x[0]))[:RARE_WORDS]
    return chosen


def _stands_at(words: Column, start: Column, phrase: str) -> Column:
    parts = phrase.split()
    hit = F.lit(True)
    for i, part in enumerate(parts):
        hit = hit & F.coalesce(F.get(words, start + i) == part, F.lit(False))
    return hit


def _label(words: Column, end: Column, notice: Notice) -> Column:
    """The notice's label with the parts that follow it; empty if it consists of parts and none follows."""
    label, so_far = F.lit(notice.label), F.lit(True)
    for i in range(MOST_PARTS if notice.parts else 0):
        word = F.get(words, end + i)
        so_far = so_far & F.coalesce(word.isin(*notice.parts), F.lit(False))
        label = F.concat(label, F.when(so_far, F.concat(F.lit("-" if notice.label or i else ""), word)).otherwise(""))
    return label


def _starts(marked: Column, word: str, at: int) -> Column:
    """Where a notice would begin, for each place of a word that is its ``at``-th."""
    return F.transform(F.filter(marked, lambda x: x["word"] == word), lambda x: x["i"] - at)


def find_licenses(docs: DataFrame, chosen: dict[Notice, list[tuple[str, int]]], text: str = "text") -> DataFrame:
    """Columns ``row``, ``n_words``, ``places`` (start and label of each name) and ``notices``.

    ``notices`` lists the labels of the notices found. Null and empty texts
    have no words and no findings.
    """
    wanted = sorted({w for places in chosen.values() for w, _ in places} | {"license"})
    w = F.col("w")
    marked = F.filter(F.transform("w", lambda x, i: F.when(x.isin(wanted), F.struct(x.alias("word"), i.alias("i")))), lambda x: x.isNotNull())
    rows = _with_words(docs, text).select("row", "w", F.when(F.arrays_overlap("w", F.array(*[F.lit(x) for x in wanted])), marked).alias("marked"))

    def named(x: Column) -> Column:
        start = {name: x["i"] - (len(name.split()) - 1) for name in NAMES}
        return F.coalesce(*[F.when(_stands_at(w, start[name], name), F.struct(
            start[name].cast("bigint").alias("start"), F.lit(label).alias("label"))) for name, label in NAMES.items()])

    places = F.filter(F.transform(F.filter("marked", lambda x: x["word"] == "license"), named), lambda x: x.isNotNull())

    def found(notice: Notice) -> Column:
        starts = None
        for word, at in chosen[notice]:
            here = _starts(F.col("marked"), word, at)
            starts = here if starts is None else F.array_intersect(starts, here)
        at = len(notice.text[:notice.text.index(notice.phrase)].split())
        verified = F.filter(starts, lambda s: _stands_at(w, s + at, notice.phrase))
        return F.transform(verified, lambda s: _label(w, s + len(notice.text.split()), notice))

    notices = F.when(F.size("marked") > 0, F.array_remove(F.flatten(F.array(*[found(n) for n in NOTICES])), ""))
    return rows.select("row", F.size("w").cast("bigint").alias("n_words"),
                       F.coalesce(places, F.array()).alias("places"), F.coalesce(notices, F.array()).alias("notices"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document the places of licence names, the labels found, and a score.

    The score is 1 with a name, 0.8 with a notice only, else 0.
    """
    docs = docs.select("doc_id", "text")
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return find_licenses(docs, rare_words(docs)).select(
        "row.doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, "notices")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).when(F.size("notices") > 0, 0.8).otherwise(0.0).alias("score"))
