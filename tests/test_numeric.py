"""Exact rounding of ratios against Python's Decimal."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerline.functions.numeric import parse_amount, rounded_ratio

MONEY = DecimalType(20, 2)
cents = st.integers(min_value=-(10 ** 19), max_value=10 ** 19)
near_ties = st.builds(lambda q, d: (q * d * 2 + d, 200 * d),
                      st.integers(-10 ** 6, 10 ** 6), st.integers(1, 10 ** 12))


def expected(n_cents, d_cents, places, multiplier):
    if d_cents == 0:
        return None
    q = Decimal(n_cents) * multiplier / Decimal(d_cents)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _check(spark, pairs, places, multiplier):
    schema = StructType([StructField("n", MONEY), StructField("d", MONEY)])
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, schema)
    out = df.select(rounded_ratio(F.col("n"), F.col("d"), places, multiplier).alias("r")).collect()
    for (n, d), row in zip(pairs, out):
        want = expected(n, d, places, multiplier)
        got = None if row.r is None else Decimal(row.r)
        assert got == want, (n, d, got, want)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=200), st.sampled_from([0, 1, 2, 4]),
       st.sampled_from([1, 100]))
def test_rounded_ratio_equals_decimal(spark, pairs, places, multiplier):
    _check(spark, pairs, places, multiplier)


@settings(max_examples=10, deadline=None)
@given(st.lists(near_ties, min_size=1, max_size=200))
def test_rounded_ratio_on_ties(spark, pairs):
    _check(spark, pairs, 2, 100)


def test_parse_amount(spark):
    cases = {"1.5e9": Decimal("1500000000.00"), "  1234.0 ": Decimal("1234.00"),
             "667117519.005": Decimal("667117519.01"), "2.530289e+09": Decimal("2530289000.00"),
             "n/a": None, "1,200": None, "NaN": None, "nan": None, "-": None, "inf": None,
             "": None, "1e18": None, "1_000": None, "1d": None, "\t-12.5\t": Decimal("-12.50")}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", parse_amount(F.col("c")).alias("v")).collect()}
    assert got == cases
