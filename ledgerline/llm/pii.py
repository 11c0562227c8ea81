"""Personal data: patterns propose spans, checksums confirm them, nearby words weigh in.

Emails, internet addresses, payment cards and phone numbers count whenever
their form is right. Bank account numbers must pass their mod-97 check, and
strings that look like keys need a well-known prefix or a word such as
"password" shortly before them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import bound, running_total

LEAST_SCORE = 0.6
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """``score`` is what the form alone is worth, ``boost`` what a context word adds."""

    name: str
    pattern: str
    score: float = 1.0
    boost: float = 0.0
    context: str = ""


# Patterns start where a run of their characters starts, or where the match
# before ended, and give nothing back, which keeps them linear on long runs.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
# Characters of a bank account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Account numbers of these countries, in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(_account(*x) for x in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"),
    Kind("key", r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,64})(?![A-Za-z0-9])", 0.3, 0.5,
         r"(?i)(?:password|passwd|token|secret|key)[\x20=:\"']*$"),
)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """The card check: every second digit from the right doubled, the sum a multiple of ten."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(account: Column) -> Column:
    """The bank account check: country and check digits moved last, letters as 10 to 35, remainder 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        digits = _digits(hit)
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    return mod97(hit) if kind == "iban" else F.lit(True)


def _score(kind: Kind, hit: Column, gap: Column) -> Column:
    known = F.when(hit.startswith("AKIA"), 0.6).otherwise(0.0) if kind.name == "key" else F.lit(0.0)
    near = F.when(F.right(gap, F.lit(CONTEXT_CHARS)).rlike(kind.context), kind.boost).otherwise(0.0) if kind.context else F.lit(0.0)
    return F.lit(kind.score) + known + near


def _accepted(kind: Kind, hit: Column, gap: Column) -> Column:
    right = _confirmed(kind.name, hit)
    return right if kind in BASE_KINDS else right & (_score(kind, hit, gap) >= LEAST_SCORE)


def _spans(kind: Kind, text: str, hits: str) -> Column:
    """Accepted matches as kind:start:end, in code points, in order.

    The text between matches, measured and summed, gives the positions.
    """
    spelled = bound(F.split(F.col(text), kind.pattern, -1), lambda gaps: _placed(kind, hits, gaps))
    return F.when(F.size(hits) > 0, spelled).otherwise(F.array().cast("array<string>"))


def _placed(kind: Kind, hits: str, gaps: Column) -> Column:
    steps = F.transform(hits, lambda hit, i: (F.length(F.get(gaps, i)) + F.length(hit)).cast("bigint"))
    placed = F.zip_with(F.arrays_zip(F.col(hits).alias("hit"), gaps.alias("gap")), running_total(steps), lambda x, end: F.struct(
        x["hit"].alias("hit"), x["gap"].alias("gap"), end.alias("end")))
    good = F.filter(F.slice(placed, F.lit(1), F.size(hits)), lambda x: _accepted(kind, x["hit"], x["gap"]))
    return F.transform(good, lambda x: F.concat_ws(":", F.lit(kind.name), x["end"] - F.length(x["hit"]), x["end"]))


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and ``found``: per kind the spans in its text.

    Null and empty texts have no spans.
    """
    kinds = BASE_KINDS + MORE_KINDS
    body = docs.select(F.struct("*").alias("row")).select("row", F.coalesce(F.col("row")[text], F.lit("")).alias("body"))
    hits = body.select("row", "body", *[F.regexp_extract_all("body", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in kinds])
    return hits.select("row", F.struct(*[_spans(k, "body", k.name).alias(k.name) for k in kinds]).alias("found"))


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each basic kind, their digest, and all spans."""
    found = F.col("found")
    joined = lambda kinds: F.array_join(F.concat(*[found[k.name] for k in kinds]), ",")
    return find_spans(docs.select("doc_id", "text")).select(
        "row.doc_id", *[F.size(found[k.name]).cast("bigint").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(joined(BASE_KINDS), 256).alias("base_sha256"), joined(BASE_KINDS + MORE_KINDS).alias("spans"))


def _replaced(kind: Kind) -> Callable[[Column, Column], Column]:
    """A gap and the match that follows it, which gives way to its kind if accepted."""
    def piece(gap: Column, i: Column) -> Column:
        hit = F.get("hits", i)
        return F.concat(gap, F.when(hit.isNull(), "").when(_accepted(kind, hit, gap), f"<{kind.name.upper()}>").otherwise(hit))
    return piece


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with accepted matches replaced by their kind, like ``<EMAIL>``.

    Kinds are replaced one after another, keys and accounts first. All other
    columns, null texts and texts without matches stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    for kind in MORE_KINDS + BASE_KINDS:
        hits = rows.select("row", "body", F.regexp_extract_all("body", F.lit(kind.pattern), F.lit(0)).alias("hits"))
        gaps = F.split("body", kind.pattern, -1)
        pieces = F.transform(gaps, _replaced(kind))
        rows = hits.select("row", F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(F.col("body")).alias("body"))
    return rows.select(*[F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
