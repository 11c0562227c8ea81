"""Exact amounts: parsing, fixed-scale casts and half-away-from-zero ratios.

Money never passes through a double before it is rounded. Ratios are
computed on integers (amounts in cents) so that a quotient is rounded exactly
once: Spark's decimal division keeps a limited number of fractional digits
and would otherwise round twice on near-ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_space
from ledgerline.schemas import MONEY, PRICE

# Plain or exponent notation with ASCII digits: -12.5, .5, 5., 2.53e+09, 1.5E9.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT = "decimal(38,0)"


def is_finite(c: Column) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """The same double, or NULL when it is NaN or infinite."""
    return F.when(is_finite(c), c)


def price_amount(c: Column) -> Column:
    """A vendor price double as ``decimal(10,2)``.

    The cast reads the double's shortest decimal form and rounds it half away
    from zero (1.005 gives 1.01). NaN, infinity and values that do not fit
    give NULL; :func:`price_out_of_range` tells the last case apart.
    """
    return F.when(is_finite(c), c.try_cast(PRICE))


def price_out_of_range(c: Column) -> Column:
    """A finite price whose 2-place rounding reaches 100,000,000."""
    return is_finite(c) & c.try_cast(PRICE).isNull()


def parse_amount(c: Column) -> Column:
    """Statement cell text as ``decimal(20,2)``, NULL when not a number.

    Surrounding white space is ignored. NaN, infinity, ``n/a``, ``-``,
    thousands separators and anything else outside :data:`NUMBER_PATTERN`
    give NULL, as do magnitudes of 10^18 or more after rounding.
    """
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))


def amount_out_of_range(c: Column) -> Column:
    """Cell text that is a finite number but does not fit ``decimal(20,2)``."""
    text = strip_space(c)
    return F.coalesce(text.rlike(NUMBER_PATTERN) & text.try_cast(MONEY).isNull(), F.lit(False))


def _scaled_int(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact integer decimal; ``c`` has at most ``scale`` places."""
    return (c * F.lit(10 ** scale)).cast(_INT)


def rounded_ratio(num: Column, den: Column, places: int, multiplier: int = 1,
                  scale: int = 2) -> Column:
    """``num * multiplier / den`` rounded once, half away from zero, to ``places``.

    Both operands are exact decimals (or integers) with at most ``scale``
    fractional digits. The result is ``decimal(38,6)`` holding an exact
    multiple of ``10**-places``; it is NULL when either input is NULL or the
    divisor is zero. The divisor keeps its sign.

    With n = |num| and d = |den| as integers, the rounded magnitude in units
    of ``10**-places`` is floor((2·n·m·10^p + d) / (2·d)); the floor is taken
    with an exact remainder so no intermediate quotient is ever rounded.
    """
    n = F.abs(_scaled_int(num, scale))
    d = F.abs(_scaled_int(den, scale))
    top = F.lit(2) * n * F.lit(multiplier * 10 ** places) + d
    bottom = F.lit(2) * d
    units = (top - top % bottom) / bottom
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den != 0, units * sign / F.lit(10 ** places))


def rounded_ratio_double(num: Column, den: Column, places: int, multiplier: int = 1) -> Column:
    """:func:`rounded_ratio` as a double, for report columns."""
    return rounded_ratio(num, den, places, multiplier).cast("double")


def percent(num: Column, den: Column, places: int) -> Column:
    """``num * 100 / den`` rounded half away from zero, as a double."""
    return rounded_ratio_double(num, den, places, multiplier=100)


def exact_mean(total: Column, count: Column, places: int, result_type=PRICE) -> Column:
    """Mean from an exact decimal sum and a count, rounded once to ``places``."""
    return rounded_ratio(total, count.cast("decimal(20,0)"), places).cast(result_type)
