"""URL filters: listed rules first, learned path templates for the rest.

Per host, the paths form a tree. Where a position holds many different, rarely
repeated segments, these become one wildcard, so that paths turn into
templates. Templates below one parent whose share of bad pages does not differ
significantly from the parent's are judged together, and a template is blocked
when its smoothed share of bad labelled pages is too high. Templates without
labels are judged with those of the nearest place above them that has some.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled

# Verdict, host and path. A rule holds for its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MANY = 20  # different segments at one place
REPEATS = 5  # pages for each of them, below which they are variable
SURE = 2.6  # standard errors between a template and its parent
PRIOR = 10  # labelled pages that the wider share of bad ones counts for
TOO_BAD = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and where there is no ``://``."""
    whole = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(whole, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(
        F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting)


def templates(paths: DataFrame) -> DataFrame:
    """Add ``template``, the generalised path, to rows with ``host`` and ``path``.

    Level by level, counts by host, template so far and segment decide where
    segments are variable. Only such counts are shuffled. A place with fewer
    than MANY pages has nothing variable below it, so paths that reach one keep
    the rest of their segments.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    rows, done = settled(paths.withColumn("rest", parts).withColumn("template", F.lit("")), "paths"), []
    part, goes_on = F.get("rest", F.lit(0)), F.size("rest") > 0
    while True:
        by_segment = rows.where(goes_on).groupBy("host", "template", part.alias("part")).count()
        places = settled(by_segment.groupBy("host", "template").agg(F.count("*").alias("different"), F.sum("count").alias("pages")).where(F.col("pages") >= MANY)
                         .select("host", "template", ((F.col("different") >= MANY) & (F.col("pages") < REPEATS * F.col("different"))).alias("variable")), "places")
        if places.isEmpty():
            break
        placed = rows.join(places, ["host", "template"], "left")
        done.append(placed.where(F.col("variable").isNull() | ~goes_on).drop("variable"))
        rows = settled(placed.where(F.col("variable").isNotNull() & goes_on).withColumn(
            "template", F.concat("template", F.lit("/"), F.when(F.col("variable"), "*").otherwise(part))).withColumn(
            "rest", F.slice("rest", F.lit(2), F.size("rest"))).drop("variable"), "level")
    whole = F.concat("template", F.array_join(F.transform("rest", lambda s: F.concat(F.lit("/"), s)), ""))
    return reduce(DataFrame.unionByName, [*done, rows]).withColumn("template", whole).drop("rest")


def blocked_templates(pages: DataFrame) -> DataFrame:
    """Host and template of those to block, from pages with ``bad`` (null: not labelled)."""
    placed = settled(pages.groupBy("host", "template").agg(F.count("bad").alias("n"), F.sum(F.col("bad").cast("bigint")).alias("n_bad")), "templates")
    usual = placed.agg(F.try_divide(F.sum("n_bad"), F.sum("n"))).first()[0] or 0.0
    parts = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    below = placed.select("*", F.posexplode(above).alias("depth", "place"))
    places = settled(below.where("n > 0").groupBy("host", "place").agg(F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad")), "places")
    nearest = below.join(places, ["host", "place"]).groupBy("host", "template", "n", "n_bad").agg(
        F.max_by(F.struct("all_n", "all_bad"), "depth").alias("near")).select("host", "template", "n", "n_bad", "near.*")
    share = F.col("all_bad") / F.col("all_n")
    merged = (F.col("all_bad") + PRIOR * F.lit(usual)) / (F.col("all_n") + PRIOR)
    # Null, thus not apart, for templates without labels.
    apart = F.abs(F.try_divide("n_bad", "n") - share) > SURE * F.sqrt(F.try_divide(F.greatest(share * (1 - share), F.lit(0.01)), F.col("n")))
    own = (F.col("n_bad") + PRIOR * share) / (F.col("n") + PRIOR)
    return nearest.where(F.when(apart, own).otherwise(merged) > TOO_BAD).select("host", "template", F.lit(True).alias("blocked"))


def url_report(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Per page its host, path, the listed rule that decides, and the verdict.

    ``labels`` holds ``page_id`` and ``bad``; a page labelled more than once is
    bad if any label says so. Pages that no rule fits and no blocked template
    covers are allowed, those without a host included.
    """
    host, path = host_and_path(F.col("url"))
    marks = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    parsed = templates(pages.select("page_id", host.alias("host"), path.alias("path")))
    tree = settled(parsed.join(marks, "page_id", "left"), "tree")
    rule = matching_rule(F.col("host"), F.col("path"))
    return tree.join(settled(blocked_templates(tree), "blocked"), ["host", "template"], "left").select(
        "page_id", "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"), "template")
