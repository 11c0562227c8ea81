"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its ratios (symbols, repeated lines,
repeated word sequences) lies above a cutoff. For each length band
and rule, the cutoffs of a fixed grid are tested on all labelled documents: the
exact binomial tail must show that a cutoff rejects less than its share of
good documents. Tests run from the loosest cutoff to stricter ones and end at
the first failure, so the risk of a wrong one is split over bands and rules only,
not over the grid. Among certified cutoffs the one that catches most bad
documents for the good ones it costs is used; without one, the rule rejects
nothing in that band.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import SPACES, bound, settled, words

SYMBOLS = "[#*$%&|<>]"
BAND_ENDS = (200, 500, 2000)  # words
GRID = 50  # cutoffs per rule
FALSE_REJECTION = 0.02  # of good documents in a band, over all rules
RISK = 0.05  # that any band and rule gets a wrong cutoff
LOOK_UP = 300  # values up to which going through a list beats sorting
COST = 20  # bad documents that one rejected good document must bring

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _twice(grams: Column) -> Column:
    """The values that occur more than once."""
    return bound(F.sort_array(grams), lambda s: F.array_distinct(F.array_compact(F.zip_with(
        s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.when(a == b, a)))))


def _their_places(grams: Column, values: Column) -> Column:
    """Where these values stand: looked up one by one if they are few, else by sorting all places."""
    looked_up = F.array_compact(F.transform(grams, lambda g, i: F.when(F.array_contains(values, g), i)))
    same = lambda x, y: F.coalesce(x["g"] == y["g"], F.lit(False))
    pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    repeated = lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
    return F.when(F.size(values) <= LOOK_UP, looked_up).otherwise(F.sort_array(F.transform(bound(pairs, repeated), lambda x: x["i"])))


def _repeated_words(grams: Column) -> Column:
    """Words covered by three-word windows that occur more than once."""
    starts = bound(_twice(grams), lambda values: _their_places(grams, values))
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
                       lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
                       lambda acc: acc["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and ``measures`` (what the rules look at).

    A null or blank text has no words and zero for every measure.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    with_words = docs.select(F.struct("*").alias("row")).select("row", words(body).alias("w"))
    grams = F.transform(F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))),
                        lambda w, i: F.xxhash64(w, F.get("w", i + 1), F.get("w", i + 2)))
    with_grams = with_words.select("row", F.size("w").cast("bigint").alias("n_words"),
                                   F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"), grams.alias("g"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    with_lines = with_grams.select("*", lines.alias("lines"))
    measures = F.struct(
        "n_words",
        F.col("word_chars"),
        (F.size(F.split(body, SYMBOLS, -1)) - 1).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("g")) == F.size("g"), F.lit(0).cast("bigint"))
        .otherwise(_repeated_words(F.col("g"))).alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
    )
    # Exploding the one struct keeps filters on it from computing the measures again.
    return with_lines.select("row", F.explode(F.array(measures)).alias("measures"))


def fails_base(m: Column) -> Column:
    """Too short, or more than half of it repeats itself."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _band(m: Column) -> Column:
    return sum((m["n_words"] >= end).cast("int") for end in BAND_ENDS)


def _step(m: Column, rule: str) -> Column:
    """The ratio of a rule on the grid: cutoff k rejects steps above k."""
    part, whole = RULES[rule]
    return F.when(m[whole] > 0, F.least(F.lit(GRID), F.ceil(GRID * m[part] / m[whole]))).otherwise(0).cast("int")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most k successes among n with chance p, summed exactly in logarithms."""
    odds = math.log(p) - math.log1p(-p)
    first = n * math.log1p(-p)
    larger_first = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(F.least(a, b) - F.greatest(a, b)))

    def add(acc, j):
        term = acc["term"] + F.log((n - j + 1) / j) + odds
        return F.struct(term.alias("term"), larger_first(acc["total"], term).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda acc: F.exp(acc["total"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", good: str = "quality",
                      false_rejection: float = FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """One row per length band with the certified cutoff of each rule (null: none).

    ``labels`` holds ``key`` and ``good`` (1 good, 0 bad); a key labelled more
    than once counts as good when any of its labels is. Unlabelled documents
    take no part. The result has at most one row for each of the fixed bands.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(good).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(good)).alias("good"))
    m = F.col("measures")
    seen = (measured.where(~fails_base(m))
            .select(F.col("row")[key].alias("key"), _band(m).alias("band"),
                    F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(m, r).alias("step")) for r in RULES])).alias("x"))
            .join(marks, "key").groupBy("band", "x.rule", "x.step")
            .agg(F.sum((F.col("good") == 1).cast("bigint")).alias("good"), F.sum((F.col("good") != 1).cast("bigint")).alias("bad")))
    sequences = (len(BAND_ENDS) + 1) * len(RULES)
    share = false_rejection / len(RULES)
    entries = F.collect_list(F.struct("step", "good", "bad"))
    above = lambda what, k: F.aggregate(F.filter("hist", lambda h: h["step"] > k), F.lit(0).cast("bigint"), lambda a, h: a + h[what])
    tested = (seen.groupBy("band", "rule").agg(entries.alias("hist"), F.sum("good").alias("n"))
              .select("band", "rule", "n", "hist", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("cutoff"))
              .select("band", "rule", "n", "cutoff", above("good", F.col("cutoff")).alias("lost"), above("bad", F.col("cutoff")).alias("caught")))
    gain = F.col("caught") - COST * F.col("lost")
    # A stricter cutoff never loses fewer good documents, so its tail is no smaller: one that passes follows only others that pass.
    sure = tested.where((gain > 0) & (F.col("lost") < share * F.col("n"))).where(
        binomial_tail(F.col("lost"), F.col("n"), share) <= risk / sequences)
    worth = F.struct(gain.alias("gain"), F.col("cutoff"))
    return sure.groupBy("band").agg(*[
        F.max_by(F.col("cutoff"), F.when(F.col("rule") == r, worth)).alias(r) for r in RULES])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false where the base rules or a certified cutoff reject the document.

    The cutoffs have one row per length band, four at most, hence the broadcast.
    """
    m = F.col("measures")
    over = [F.coalesce(_step(m, r) > F.col(r), F.lit(False)) for r in RULES]
    rejected = over[0] | over[1] | over[2]
    return (measured.withColumn("band", _band(m)).join(F.broadcast(cutoffs), "band", "left")
            .select("row", "measures", (~fails_base(m) & ~rejected).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Each row is judged by its own text; rows that share an id do not affect one
    another. Without labels only the base rules apply.
    """
    measured = settled(measure(docs), "measures")
    cutoffs = settled(certified_cutoffs(measured, labels), "cutoffs")
    return judge(measured, cutoffs).where("kept").select("row.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the measures, whether the base rules reject it, and the verdict."""
    measured = settled(measure(docs.select("doc_id", "text")).select(F.struct("row.doc_id").alias("row"), "measures"), "measures")
    cutoffs = settled(certified_cutoffs(measured, labels), "cutoffs")
    m = F.col("measures")
    return judge(measured, cutoffs).select(
        "row.doc_id", *[m[c].alias(c) for c in MEASURES], fails_base(m).alias("base_failed"), "kept")
