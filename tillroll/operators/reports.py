"""The eleven published reports (ten of them over the priced fact).

Each takes the decimal fact of ``priced_lines`` and returns the report
with its published column names.  ``Σ x`` below is the exact sum of x over
a group, rounded half away from zero to cents; conditional sums add 0 for
rows failing the condition.  Every sales figure includes tax.  Ordered
reports break ties on their group keys so that output is deterministic.

Aggregations are plain ``groupBy``s, so Spark combines partial sums on the
map side before the shuffle; hot keys (the guest account, best-selling
products) shrink to one partial row per task before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bands import band
from tillroll.functions.money import as_double, exact_mean_cents, sum_cents, sum_cents_if

TOTAL = "total_price_after_discount_tax"
KEPT = "total_price_after_discount_tax_return_check"
TAX = "tax_amount"

TAX_BRACKETS = ((0.0, 0.1, "0 - 0.1"), (0.1, 0.2, "0.11 - 0.2"))
TAX_BRACKET_OTHER = "others"
SPEND_TIERS = ((0.0, 500.0, "low_expenditure_tier"), (500.0, 1000.0, "medium_expenditure_tier"))
SPEND_TIER_OTHER = "high_expenditure_tier"
REGION_LOW = "low_performing_geographic_location"
REGION_HIGH = "high_performing_geographic_location"


def _returned() -> Column:
    return F.col("is_returned")


def _publish(df: DataFrame, money: Sequence[str]) -> DataFrame:
    return df.withColumns({c: as_double(c) for c in money})


def sales_by_transaction(fact: DataFrame) -> DataFrame:
    """Billed, kept and refunded amount per basket, largest bill first."""
    out = fact.groupBy("transaction_id").agg(
        sum_cents(TOTAL).alias("sum_of_total_amount_after_discount_tax"),
        sum_cents(KEPT).alias("sum_of_amount_non_returned"),
        sum_cents_if(_returned(), TOTAL).alias("sum_of_amount_returned"),
    )
    out = _publish(out, out.columns[1:])
    return out.orderBy(F.desc("sum_of_total_amount_after_discount_tax"), "transaction_id")


def tax_by_transaction(fact: DataFrame) -> DataFrame:
    """Tax kept and tax refunded per basket, largest kept tax first."""
    out = fact.groupBy("transaction_id").agg(
        sum_cents_if(~_returned(), TAX).alias("non_returned_products_tax_amount"),
        sum_cents_if(_returned(), TAX).alias("returned_products_tax_amount"),
    )
    out = _publish(out, out.columns[1:])
    return out.orderBy(F.desc("non_returned_products_tax_amount"), "transaction_id")


def daily_sales_and_tax(fact: DataFrame) -> DataFrame:
    """Kept and refunded tax, and billed, kept and refunded sales per raw date
    string (not parsed or trimmed), best day first."""
    out = fact.groupBy("date").agg(
        sum_cents_if(~_returned(), TAX).alias("non_returned_products_tax_amount"),
        sum_cents_if(_returned(), TAX).alias("returned_products_tax_amount"),
        sum_cents(TOTAL).alias("sum_of_total_amount_after_discount_tax"),
        sum_cents(KEPT).alias("sum_of_amount_non_returned_products"),
        sum_cents_if(_returned(), TOTAL).alias("sum_of_amount_returned_products"),
    )
    out = _publish(out, out.columns[1:])
    return out.orderBy(F.desc("sum_of_amount_non_returned_products"), "date")


def customer_yearly_spend(fact: DataFrame) -> DataFrame:
    """Spend net of returns per customer and purchase year (null year its own
    group), by customer, latest year first."""
    out = fact.groupBy("customer_id", "year").agg(
        sum_cents(KEPT).alias("sum_of_amount_spent_by_customer")
    )
    out = _publish(out, ["sum_of_amount_spent_by_customer"])
    return out.orderBy(F.asc("customer_id"), F.desc("year"))


def product_sales_and_tax(fact: DataFrame) -> DataFrame:
    """Sales and tax net of returns per product, best seller first."""
    out = fact.groupBy("product_id").agg(
        sum_cents(KEPT).alias("total_sales_amount_per_products"),
        sum_cents_if(~_returned(), TAX).alias("total_tax_amount_per_products"),
    )
    out = _publish(out, out.columns[1:])
    return out.orderBy(F.desc("total_sales_amount_per_products"), "product_id")


def tax_bracket(tax_rate: Column, brackets=TAX_BRACKETS, other: str = TAX_BRACKET_OTHER) -> Column:
    """Band label of a tax rate; negative, null and high rates get ``other``."""
    return band(tax_rate, brackets, other)


def sales_by_tax_bracket(
    fact: DataFrame, brackets=TAX_BRACKETS, other: str = TAX_BRACKET_OTHER
) -> DataFrame:
    """Sales net of returns per tax-rate band; empty bands give no row."""
    out = fact.groupBy(tax_bracket(F.col("tax_rate"), brackets, other).alias("tax_brackets")).agg(
        sum_cents(KEPT).alias("total_sales_by_tax_brackets")
    )
    return _publish(out, ["total_sales_by_tax_brackets"])


def promotion_sales_by_membership(fact: DataFrame) -> DataFrame:
    """Kept sales with a promotion (discount > 0) and without (= 0) per exact
    membership level.  A negative discount counts in neither column."""
    out = fact.groupBy("membership_level").agg(
        sum_cents_if(F.col("discount") > 0, KEPT).alias("total_sales_with_promotions"),
        sum_cents_if(F.col("discount") == 0, KEPT).alias("total_sales_without_promotions"),
    )
    return _publish(out, out.columns[1:])


def customer_spend_segments(
    fact: DataFrame, tiers=SPEND_TIERS, other: str = SPEND_TIER_OTHER
) -> DataFrame:
    """Average kept amount per line for each customer and year, and its tier.

    Returned lines count as 0.  The mean is exact, then rounded to cents.
    Negative and null averages fall to ``other``.
    """
    out = fact.groupBy("customer_id", "year").agg(
        exact_mean_cents(KEPT).alias("avg_customer_expenditure_yearly")
    )
    out = _publish(out, ["avg_customer_expenditure_yearly"])
    return out.withColumn(
        "customer_expenditure_segmentation",
        band(F.col("avg_customer_expenditure_yearly"), tiers, other),
    )


def customer_brand_habits(fact: DataFrame) -> DataFrame:
    """Lines (not units) bought per customer and brand, returned lines and
    fan-out rows included; a null brand is its own group."""
    out = fact.groupBy("customer_id", F.col("attribute.brand").alias("brand_of_product")).agg(
        F.count("*").alias("no_of_times_customer_purchased_brand")
    )
    return out.orderBy(
        F.desc("no_of_times_customer_purchased_brand"),
        F.asc_nulls_first("customer_id"),
        F.asc_nulls_first("brand_of_product"),
    )


def regional_performance(fact: DataFrame, threshold: float = 3000.0) -> DataFrame:
    """Sales and tax net of returns per region and year, with a label.

    Tax is summed over unreturned lines only and is null for a group with
    none.  Sales from 0 to ``threshold`` inclusive are low performing;
    anything else, negative or null sales included, is high performing.
    """
    out = fact.groupBy("geographic_region", "year").agg(
        sum_cents(KEPT).alias("total_sales_per_geographic_region_per_year"),
        F.round(F.sum(F.when(~_returned(), F.col(TAX))), 2).alias(
            "total_tax_per_geographic_region_per_year"
        ),
    )
    out = _publish(out, out.columns[2:])
    label = band(
        F.col("total_sales_per_geographic_region_per_year"), ((0.0, threshold, REGION_LOW),), REGION_HIGH
    )
    return out.withColumn("performance_per_geographic_region", label).orderBy(
        F.desc("total_sales_per_geographic_region_per_year"),
        F.desc("total_tax_per_geographic_region_per_year"),
        "geographic_region",
        "year",
    )


# Oracle SQL (DuckDB dialect) for each report, appended to the fact's
# WITH list from the pricing module.
def _money(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DOUBLE)"


_KEPT = "total_price_after_discount_tax_return_check"
_TOTAL = "total_price_after_discount_tax"

SALES_BY_TRANSACTION_SQL = f"""
SELECT transaction_id,
       {_money(f"SUM({_TOTAL})")} AS sum_of_total_amount_after_discount_tax,
       {_money(f"SUM({_KEPT})")} AS sum_of_amount_non_returned,
       {_money(f"SUM(CASE WHEN is_returned THEN {_TOTAL} ELSE 0 END)")} AS sum_of_amount_returned
FROM fact GROUP BY transaction_id
ORDER BY sum_of_total_amount_after_discount_tax DESC NULLS LAST, transaction_id
"""

TAX_BY_TRANSACTION_SQL = f"""
SELECT transaction_id,
       {_money("SUM(CASE WHEN NOT is_returned THEN tax_amount ELSE 0 END)")}
         AS non_returned_products_tax_amount,
       {_money("SUM(CASE WHEN is_returned THEN tax_amount ELSE 0 END)")}
         AS returned_products_tax_amount
FROM fact GROUP BY transaction_id
ORDER BY non_returned_products_tax_amount DESC NULLS LAST, transaction_id
"""

DAILY_SALES_AND_TAX_SQL = f"""
SELECT date,
       {_money("SUM(CASE WHEN NOT is_returned THEN tax_amount ELSE 0 END)")}
         AS non_returned_products_tax_amount,
       {_money("SUM(CASE WHEN is_returned THEN tax_amount ELSE 0 END)")}
         AS returned_products_tax_amount,
       {_money(f"SUM({_TOTAL})")} AS sum_of_total_amount_after_discount_tax,
       {_money(f"SUM({_KEPT})")} AS sum_of_amount_non_returned_products,
       {_money(f"SUM(CASE WHEN is_returned THEN {_TOTAL} ELSE 0 END)")}
         AS sum_of_amount_returned_products
FROM fact GROUP BY date
ORDER BY sum_of_amount_non_returned_products DESC NULLS LAST, date
"""

CUSTOMER_YEARLY_SPEND_SQL = f"""
SELECT customer_id, year, {_money(f"SUM({_KEPT})")} AS sum_of_amount_spent_by_customer
FROM fact GROUP BY customer_id, year
ORDER BY customer_id, year DESC NULLS LAST
"""

PRODUCT_SALES_AND_TAX_SQL = f"""
SELECT product_id,
       {_money(f"SUM({_KEPT})")} AS total_sales_amount_per_products,
       {_money("SUM(CASE WHEN NOT is_returned THEN tax_amount ELSE 0 END)")}
         AS total_tax_amount_per_products
FROM fact GROUP BY product_id
ORDER BY total_sales_amount_per_products DESC NULLS LAST, product_id
"""

SALES_BY_TAX_BRACKET_SQL = f"""
SELECT CASE WHEN tax_rate >= 0 AND tax_rate <= 0.1 THEN '0 - 0.1'
            WHEN tax_rate > 0.1 AND tax_rate <= 0.2 THEN '0.11 - 0.2'
            ELSE 'others' END AS tax_brackets,
       {_money(f"SUM({_KEPT})")} AS total_sales_by_tax_brackets
FROM fact GROUP BY 1
"""

PROMOTION_SALES_BY_MEMBERSHIP_SQL = f"""
SELECT membership_level,
       {_money(f"SUM(CASE WHEN discount > 0 THEN {_KEPT} ELSE 0 END)")}
         AS total_sales_with_promotions,
       {_money(f"SUM(CASE WHEN discount = 0 THEN {_KEPT} ELSE 0 END)")}
         AS total_sales_without_promotions
FROM fact GROUP BY membership_level
"""

CUSTOMER_SPEND_SEGMENTS_SQL = f"""
SELECT customer_id, year, avg_customer_expenditure_yearly,
       CASE WHEN avg_customer_expenditure_yearly >= 0 AND avg_customer_expenditure_yearly <= 500
              THEN 'low_expenditure_tier'
            WHEN avg_customer_expenditure_yearly > 500 AND avg_customer_expenditure_yearly <= 1000
              THEN 'medium_expenditure_tier'
            ELSE 'high_expenditure_tier' END AS customer_expenditure_segmentation
FROM (
  SELECT customer_id, year,
         CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
           AS avg_customer_expenditure_yearly
  FROM (SELECT customer_id, year, SUM(CAST({_KEPT} * 100 AS BIGINT)) AS s, COUNT({_KEPT}) AS n
        FROM fact GROUP BY customer_id, year))
"""

CUSTOMER_BRAND_HABITS_SQL = """
SELECT customer_id, attribute.brand AS brand_of_product,
       COUNT(*) AS no_of_times_customer_purchased_brand
FROM fact GROUP BY 1, 2
ORDER BY no_of_times_customer_purchased_brand DESC, customer_id NULLS FIRST,
         brand_of_product NULLS FIRST
"""

REGIONAL_PERFORMANCE_SQL = f"""
SELECT geographic_region, year, sales AS total_sales_per_geographic_region_per_year,
       tax AS total_tax_per_geographic_region_per_year,
       CASE WHEN sales >= 0 AND sales <= 3000 THEN 'low_performing_geographic_location'
            ELSE 'high_performing_geographic_location' END AS performance_per_geographic_region
FROM (SELECT geographic_region, year, {_money(f"SUM({_KEPT})")} AS sales,
             {_money("SUM(CASE WHEN NOT is_returned THEN tax_amount END)")} AS tax
      FROM fact GROUP BY geographic_region, year)
ORDER BY sales DESC NULLS LAST, tax DESC NULLS LAST, geographic_region, year
"""


def regional_performance_order(report: DataFrame) -> DataFrame:
    """Order a stored regional report as ``regional_performance`` does."""
    return report.orderBy(
        F.desc("total_sales_per_geographic_region_per_year"),
        F.desc("total_tax_per_geographic_region_per_year"),
        "geographic_region",
        "year",
    )
