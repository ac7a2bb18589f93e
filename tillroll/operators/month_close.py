"""How each month's sales changed after its books were closed.

Baskets and returns land late.  A sale thus has two dates: the day it was made,
which decides its month, and the time it landed, which decides whether the
books knew it at the close.  Both views come from one pass over the priced lines:
what was known at the close, and what is known now.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, purchase_day
from tillroll.functions.money import MONEY, as_double
from tillroll.operators import pricing
from tillroll.operators.few_matches import left_join_few
from tillroll.operators.quality import utc_day
from tillroll.sources.tables import RetailTables


def restate_closed_months(tables: RetailTables, close_days: int = 7) -> DataFrame:
    """One row per month: sales known at the close, changes since then, and sales known now.

    ``tables.transactions`` and ``tables.returns`` carry ``received_at``.  A month
    closes at 00:00 UTC ``close_days`` days into the time after the first day of the next
    month.  ``later_refunds`` is what returns landed since the close took back, so
    closed_sales + late_basket_sales - later_refunds = current_sales.

    A line is cancelled by its first return, so the time at which that one landed
    says whether the line still counted at the close; no second fact is built.
    """
    month = month_start(purchase_day("date"))
    # Returns are joined to whole baskets, before their items are taken apart and priced.
    returned = tables.returns.where("return_product_id IS NOT NULL").groupBy("transaction_id", "return_product_id")
    first_returns = returned.agg(F.min("received_at").alias("returned_at")).groupBy("transaction_id").agg(
        F.map_from_entries(F.collect_list(F.struct("return_product_id", "returned_at"))).alias("first_returns")
    )
    baskets = left_join_few(tables.transactions, first_returns, ["transaction_id"])
    lines = pricing.customer_lines(replace(tables, transactions=baskets), "received_at", "first_returns")
    lines = lines.withColumn("returned_at", F.try_element_at("first_returns", F.col("product_id"))).drop("first_returns")
    lines = pricing.price_lines(lines, tables).select(
        "received_at", "returned_at", month.alias("month"), F.col("total_price_after_discount_tax").alias("total")
    )
    close = F.date_add(F.add_months("month", 1), close_days)
    late = utc_day("received_at") >= close
    kept = F.col("returned_at").isNull()
    kept_at_close = kept | (utc_day("returned_at") >= close)

    def total(*conditions) -> DataFrame:
        return F.coalesce(F.sum(F.when(conditions[0] & conditions[-1], F.col("total"))), F.lit(0)).cast(MONEY)

    months = (
        lines.where("month IS NOT NULL")
        .groupBy("month")
        .agg(total(~late, kept_at_close).alias("closed"), total(late, kept).alias("late"), total(kept).alias("current"))
    )
    return months.select(
        "month",
        as_double("closed").alias("closed_sales"),
        as_double("late").alias("late_basket_sales"),
        as_double(F.col("closed") + F.col("late") - F.col("current")).alias("later_refunds"),
        as_double("current").alias("current_sales"),
    )


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.  It builds the
# fact of each month's close anew, from the baskets and returns that had landed by then.
RESTATE_CLOSED_MONTHS_SQL = """
, landed AS (
  SELECT transaction_id, customer_id, date, items, received_at AT TIME ZONE 'UTC' AS received_at,
         date_trunc('month', try_strptime(nullif(regexp_extract(date, '^\\s*(\\d{4}-\\d{2}-\\d{2})(?:[T ].*|\\s*)$', 1), ''), '%Y-%m-%d'))::DATE AS month
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL AND items IS NOT NULL),
back AS (
  SELECT transaction_id, return_product_id AS product_id, received_at AT TIME ZONE 'UTC' AS returned_at
  FROM return_products
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND return_product_id IS NOT NULL),
sold AS (
  SELECT b.transaction_id, b.customer_id, b.month, b.received_at, b.month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS closed_at,
         it.product_id AS product_id, it.quantity AS quantity
  FROM landed b, unnest(b.items) AS u(it)
  WHERE b.month IS NOT NULL AND it.product_id IS NOT NULL),
gross AS (
  SELECT s.*, p.tax_rate, coalesce(r.discount, 0.0) AS discount,
         CAST(ROUND(try_cast(CAST(p.price AS VARCHAR) AS DECIMAL(22,2)) * s.quantity, 2) AS DECIMAL(22,2)) AS gross
  FROM sold s JOIN cust c ON s.customer_id = c.customer_id JOIN prod p ON s.product_id = p.product_id
  LEFT JOIN rules r ON r.applicable_products = s.product_id AND r.membership_level = c.membership_level),
net AS (
  SELECT *, CAST(gross - CAST(ROUND(gross * try_cast(CAST(discount AS VARCHAR) AS DECIMAL(14,10)), 2) AS DECIMAL(22,2)) AS DECIMAL(22,2)) AS net
  FROM gross),
billed AS (
  SELECT *, CAST(net + CAST(ROUND(net * try_cast(CAST(tax_rate AS VARCHAR) AS DECIMAL(14,10)), 2) AS DECIMAL(22,2)) AS DECIMAL(22,2)) AS total
  FROM net),
now_known AS (
  SELECT b.month, coalesce(sum(total) FILTER (WHERE k.product_id IS NULL), 0) AS current_sales,
         coalesce(sum(total) FILTER (WHERE k.product_id IS NULL AND b.received_at >= b.closed_at), 0) AS late
  FROM billed b LEFT JOIN back k ON k.transaction_id = b.transaction_id AND k.product_id = b.product_id
  GROUP BY b.month),
then_known AS (
  SELECT b.month, coalesce(sum(total) FILTER (WHERE k.product_id IS NULL), 0) AS closed_sales
  FROM billed b
  LEFT JOIN back k ON k.transaction_id = b.transaction_id AND k.product_id = b.product_id AND k.returned_at < b.closed_at
  WHERE b.received_at < b.closed_at
  GROUP BY b.month)
SELECT n.month, CAST(coalesce(t.closed_sales, 0) AS DOUBLE) AS closed_sales, CAST(n.late AS DOUBLE) AS late_basket_sales,
       CAST(coalesce(t.closed_sales, 0) + n.late - n.current_sales AS DOUBLE) AS later_refunds, CAST(n.current_sales AS DOUBLE) AS current_sales
FROM now_known n LEFT JOIN then_known t ON t.month = n.month
"""
