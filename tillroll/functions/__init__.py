"""Column expressions shared by the operators: money, dates and banding."""

from tillroll.functions.money import (
    MONEY,
    RATE,
    as_double,
    cents,
    exact_mean_cents,
    rate,
    round_cents,
    sum_cents,
    sum_cents_if,
    sum_cents_where,
)
from tillroll.functions.dates import purchase_day, purchase_year, month_start

__all__ = [
    "MONEY",
    "RATE",
    "as_double",
    "cents",
    "exact_mean_cents",
    "rate",
    "round_cents",
    "sum_cents",
    "sum_cents_if",
    "sum_cents_where",
    "purchase_day",
    "purchase_year",
    "month_start",
]
