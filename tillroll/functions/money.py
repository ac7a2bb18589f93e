"""Exact money arithmetic.

Amounts arrive as doubles.  Rounding a double to cents twice in a row gives
different cents than one would compute by hand (1.005 is stored as
1.00499999...), so every amount is turned into a decimal first and all
pricing steps run in decimal arithmetic, rounded half away from zero.
Results are cast back to double only when a report is published.

``MONEY`` keeps two decimal places; ``RATE`` keeps ten, enough for any tax
rate or discount written by hand.  The product of the two stays below
Spark's 38-digit limit, so no multiplication loses precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

MONEY = DecimalType(22, 2)
RATE = DecimalType(14, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """A double amount as an exact decimal rounded half-up to cents.

    The double is read as its shortest decimal form (1.005 stays 1.005) and
    then rounded, so 1.005 becomes 1.01.  NaN and infinities become null.
    """
    return _col(c).try_cast(MONEY)


def rate(c: Column | str) -> Column:
    """A double rate (0.15 means 15%) as an exact decimal."""
    return _col(c).try_cast(RATE)


def round_cents(c: Column | str) -> Column:
    """Round a decimal expression half away from zero to cents."""
    return F.round(_col(c), 2).cast(MONEY)


def sum_cents(c: Column | str) -> Column:
    """Sum of a decimal amount, rounded to cents; null when all terms are."""
    return F.round(F.sum(_col(c)), 2)


def sum_cents_if(cond: Column, c: Column | str) -> Column:
    """Sum of an amount over rows where ``cond`` holds, 0 when none does."""
    return F.round(F.sum(F.when(cond, _col(c)).otherwise(F.lit(0))), 2)


def exact_mean_cents(c: Column | str) -> Column:
    """Exact mean of a cents amount, rounded half away from zero to cents.

    Works on whole cents in 64-bit integers: for a sum s over n terms the
    rounded mean is (2|s| + n) div 2n, carrying the sign of s.  Null when no
    term is set.
    """
    amount = _col(c)
    s = F.sum((amount * 100).cast("long"))
    n = F.count(amount)
    whole = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    signed = F.when(s < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed.cast(MONEY) / 100).cast(MONEY))


def as_double(c: Column | str) -> Column:
    """Publish a decimal amount as a double."""
    return _col(c).cast(DoubleType())


def sum_cents_where(cond: Column, c: Column | str) -> Column:
    """Sum of an amount over rows where ``cond`` holds, rounded to cents.

    0 when no row satisfies ``cond``; null when some do but all their
    amounts are null.
    """
    amount = _col(c)
    total = F.sum(F.when(cond, amount))
    none = F.count(F.when(cond, F.lit(1))) == 0
    return F.round(F.coalesce(total, F.when(none, F.lit(0).cast(MONEY))), 2)
