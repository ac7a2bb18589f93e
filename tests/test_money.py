"""Exact money: Spark's pricing equals step-by-step decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import pricing

CENT = Decimal("0.01")


def half_up(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def by_hand(price, quantity, discount, tax_rate):
    gross = half_up(half_up(Decimal(repr(price))) * quantity)
    discount_amount = half_up(gross * Decimal(repr(discount)))
    net = half_up(gross - discount_amount)
    tax = half_up(net * Decimal(repr(tax_rate)))
    return gross, discount_amount, net, tax, half_up(net + tax)


money = st.floats(min_value=-1000, max_value=100000, allow_nan=False).map(lambda x: round(x, 3))
rates = st.sampled_from([0.0, 0.05, 0.1, 0.105, 0.15, 0.2, 0.25, 0.5, 1.0, -0.1, 0.125, 0.333])
rows = st.lists(st.tuples(money, st.integers(-3, 500), rates, rates), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_pricing_matches_decimal_arithmetic(spark, batch):
    df = spark.createDataFrame(batch, "price double, quantity int, rule_discount double, tax_rate double")
    out = (
        df.transform(pricing.line_gross_amount)
        .transform(pricing.line_discount)
        .transform(pricing.line_tax)
        .select(
            "price",
            "quantity",
            "discount",
            "tax_rate",
            F.col("total_price_before_discount_tax").alias("gross"),
            "discount_amount",
            F.col("total_price_after_discount").alias("net"),
            F.col("tax_amount").alias("tax"),
            F.col("total_price_after_discount_tax").alias("total"),
        )
        .collect()
    )
    for r in out:
        assert (r.gross, r.discount_amount, r.net, r.tax, r.total) == by_hand(
            r.price, r.quantity, r.discount, r.tax_rate
        )
