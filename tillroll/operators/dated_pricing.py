"""Basket lines priced by what was valid on their purchase day.

The priced fact takes the price that the product table lists now and every
promotion there is.  Here each line gets the price, tax rate and promotions of
its own day, and a return refunds only the units that came back.

Periods are attached, not joined: all periods of a product (or promotion) are
one list on one row, and a line picks from the list of its product.  So there
is no range join and no intermediate row per period; the joins are on equal
keys, whose hot products adaptive execution can split or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions.dates import purchase_day
from tillroll.functions.money import MONEY, as_double
from tillroll.operators import pricing

DATED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "day",
    "membership_level",
    "geographic_region",
    "quantity",
    "price",
    "tax_rate",
    "discount",
    "discount_amount",
    "tax_amount",
    "total_price_after_discount_tax",
    "refund_amount",
    "kept_amount",
]
DATED_AMOUNTS = DATED_COLUMNS[-5:]


def _covers(day: Column, period: Column) -> Column:
    """Whether a period holds a day; both ends belong to it, and null has no end."""
    return (period["valid_from"] <= day) & (period["valid_to"].isNull() | (period["valid_to"] >= day))


def price_periods(prices: DataFrame) -> DataFrame:
    """One row per product with the list of its usable price periods."""
    usable = prices.where("product_id IS NOT NULL").na.drop(subset=["price", "tax_rate"])
    period = F.struct("valid_from", "valid_to", "price", "tax_rate")
    return usable.groupBy("product_id").agg(F.collect_set(period).alias("price_periods"))


def price_on(day: Column) -> Column:
    """The one of a row's ``price_periods`` that counts on a day, or null: of those that hold it, the one that began last."""
    return F.array_max(F.filter("price_periods", lambda p: _covers(day, p)))


def join_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the price and tax rate valid on each line's ``day``.

    Of overlapping periods the one that began last counts.  Lines on days
    without a price drop out.
    """
    priced = lines.join(price_periods(prices), "product_id").withColumn("valid", price_on(F.col("day")))
    priced = priced.where("valid IS NOT NULL")
    return priced.withColumns({"price": F.col("valid.price"), "tax_rate": F.col("valid.tax_rate")}).drop("valid", "price_periods")


def join_running_promotions(lines: DataFrame, rules: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach the discount of every rule for the line's product and level that runs on its day.

    Adds ``rule_discount``, null when no rule runs.  A promotion with several
    periods on one day still counts once.
    """
    running = periods.groupBy("promo_id").agg(F.collect_set(F.struct("valid_from", "valid_to")).alias("promo_periods"))
    dated = rules.join(running, "promo_id").select(
        F.col("applicable_products").alias("rule_product"),
        F.col("membership_level").alias("rule_level"),
        F.col("discount").alias("rule_discount"),
        "promo_periods",
    )
    applies = (
        (F.col("product_id") == F.col("rule_product"))
        & (F.col("membership_level") == F.col("rule_level"))
        & F.exists("promo_periods", lambda p: _covers(F.col("day"), p))
    )
    return lines.join(dated, applies, "left").drop("rule_product", "rule_level", "promo_periods")


def returned_units(transactions: DataFrame, quantities: DataFrame) -> DataFrame:
    """Units returned and bought per basket and product, for products that came back.

    Each return_id counts once, and only positive quantities do.
    """
    returned = (
        quantities.dropDuplicates(["return_id"])
        .where("quantity > 0 AND return_product_id IS NOT NULL")
        .groupBy("transaction_id", F.col("return_product_id").alias("product_id"))
        .agg(F.sum("quantity").alias("returned_units"))
    )
    items = transactions.select("transaction_id", F.inline("items")).where("quantity > 0")
    bought = items.join(returned, ["transaction_id", "product_id"]).groupBy("transaction_id", "product_id")
    return bought.agg(F.first("returned_units").alias("returned_units"), F.sum("quantity").alias("bought_units"))


def refund_returned_units(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Refund the returned share of each line's total, rounded to cents, and keep the rest.

    The share is worked out in whole cents: t cents times r of b units, rounded
    half away from zero, is (2 |t| r + b) div 2 b with the sign of t.
    """
    total = F.col("total_price_after_discount_tax")
    whole = (F.abs(total) * 100).cast("long")
    bought = F.col("bought_units")
    share = F.call_function("div", whole * 2 * F.least("returned_units", "bought_units") + bought, bought * 2)
    refund = F.when(total < 0, -share).otherwise(share).cast(MONEY) / 100
    refund = F.when(total.isNull(), None).when(bought.isNull(), 0).otherwise(refund).cast(MONEY)
    out = lines.join(units, ["transaction_id", "product_id"], "left").withColumn("refund_amount", refund)
    return out.withColumn("kept_amount", (total - F.col("refund_amount")).cast(MONEY)).drop("returned_units", "bought_units")


def dated_lines(
    transactions: DataFrame,
    customers: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    promotion_periods: DataFrame,
    return_quantities: DataFrame,
) -> DataFrame:
    """Every dated basket line with the price, tax and promotions of its day, amounts as decimals.

    One row per item, matching customer row and running promotion rule.
    ``transactions``, ``customers`` and ``rules`` are loaded tables, the others
    are read as landed.  Lines without a valid day, a known customer or a price
    drop out.  A null quantity nulls all amounts.
    """
    lines = (
        pricing.explode_line_items(transactions)
        .withColumn("day", purchase_day("date"))
        .where("day IS NOT NULL")
        .transform(pricing.join_customers, customers.select("customer_id", *pricing.CUSTOMER_COLUMNS))
        .transform(join_prices, prices)
        .transform(join_running_promotions, rules, promotion_periods)
        .transform(pricing.line_gross_amount)
        .transform(pricing.line_discount)
        .transform(pricing.line_tax)
        .transform(refund_returned_units, returned_units(transactions, return_quantities))
    )
    return lines.select(*DATED_COLUMNS)


def publish_dated_lines(lines: DataFrame) -> DataFrame:
    """The dated lines with amounts as doubles."""
    return lines.withColumns({c: as_double(c) for c in DATED_AMOUNTS})


def promotion_uplift(daily: DataFrame, rules: DataFrame, periods: DataFrame, weeks: int = 4) -> DataFrame:
    """Kept sales of promoted products before, during and after each promotion period, by level.

    ``daily`` is :func:`daily_kept_sales` (read several times, so best stored).
    The windows before and after are ``weeks`` weeks long.  Overlapping periods
    each count a sale in full.

    Sales of any window are the difference of two running totals.  Each period
    asks for the totals at its four cuts, and one pass over a product's days
    answers all cuts, however long or many the windows are.
    """
    span = 7 * weeks
    valid = periods.where("valid_from <= valid_to").select("promo_id", "valid_from", "valid_to").distinct()
    products = rules.select("promo_id", F.col("applicable_products").alias("product_id")).where("product_id IS NOT NULL").distinct()
    # Each cut ends one window (+1) and begins the next (-1).
    cuts = [
        (F.date_sub("valid_from", span + 1), (-1, 0, 0)),
        (F.date_sub("valid_from", 1), (1, -1, 0)),
        (F.col("valid_to"), (0, 1, -1)),
        (F.date_add("valid_to", span), (0, 0, 1)),
    ]
    cut = F.explode(F.array(*(F.struct(day.alias("day"), *(F.lit(s).alias(w) for s, w in zip(signs, _WINDOWS))) for day, signs in cuts)))
    asked = valid.join(products, "promo_id").select("*", cut.alias("cut")).select("product_id", "promo_id", "valid_from", "valid_to", "cut.*")
    asked = asked.join(daily.select("product_id", "membership_level").distinct(), "product_id")

    until = Window.partitionBy("product_id", "membership_level").orderBy("day", F.col("promo_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.unionByName(asked, allowMissingColumns=True).withColumns({"total": F.sum("kept").over(until), "seen": F.sum("lines").over(until)})
    totals = totals.where("promo_id IS NOT NULL").withColumns({x: F.coalesce(x, F.lit(0)) for x in ("total", "seen")})
    signed = {w: F.sum(F.col(w) * F.col("total")).cast(MONEY).alias(f"sales_{w}") for w in _WINDOWS}
    lines_seen = F.sum((F.col("before") + F.col("during") + F.col("after")) * F.col("seen")).alias("seen")
    sums = totals.groupBy("promo_id", "valid_from", "valid_to", "membership_level").agg(*signed.values(), lines_seen).where("seen > 0")

    ends = F.broadcast(daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    days_before = _days_within(F.date_sub("valid_from", span), F.date_sub("valid_from", 1))
    days_during = _days_within(F.col("valid_from"), F.col("valid_to"))
    per_day = as_double("sales_during") / days_during / (as_double("sales_before") / days_before)
    uplift = F.when((F.col("sales_before") > 0) & (days_during > 0), per_day - 1)
    return sums.join(ends).select(
        "promo_id", "valid_from", "valid_to", "membership_level", *(as_double(f"sales_{w}").alias(f"sales_{w}") for w in _WINDOWS), uplift.alias("uplift")
    )


_WINDOWS = ("before", "during", "after")


def _days_within(start: Column, end: Column) -> Column:
    """Days of a window that lie between the first and the last day of sales."""
    return F.greatest(F.datediff(F.least(end, "last_day"), F.greatest(start, "first_day")) + 1, F.lit(0))


def daily_kept_sales(lines: DataFrame) -> DataFrame:
    """Kept amount and number of dated lines per product, membership level and day."""
    kept = F.coalesce(F.sum("kept_amount"), F.lit(0)).cast(MONEY)
    return lines.groupBy("product_id", "membership_level", "day").agg(kept.alias("kept"), F.count("*").alias("lines"))


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.
_DATED_LINES_SQL = """
, usable AS (
  SELECT DISTINCT product_id, valid_from, valid_to, price, tax_rate FROM product_prices
  WHERE price IS NOT NULL AND NOT isnan(price) AND tax_rate IS NOT NULL AND NOT isnan(tax_rate)),
sold AS (
  SELECT l.transaction_id, l.customer_id, l.product_id, l.day, l.quantity, c.membership_level, c.geographic_region
  FROM lines l JOIN cust c ON l.customer_id = c.customer_id WHERE l.day IS NOT NULL),
day_prices AS (
  SELECT s.product_id, s.day, max_by(u.price, u.valid_from) AS price, max_by(u.tax_rate, u.valid_from) AS tax_rate
  FROM (SELECT DISTINCT product_id, day FROM sold) s
  JOIN usable u ON u.product_id = s.product_id AND u.valid_from <= s.day AND (u.valid_to IS NULL OR s.day <= u.valid_to)
  GROUP BY s.product_id, s.day),
numbered AS (SELECT *, row_number() OVER () AS rule_no FROM rules),
running AS (
  SELECT DISTINCT r.rule_no, r.applicable_products AS product_id, r.membership_level, r.discount, d.day
  FROM numbered r JOIN promotion_periods p ON p.promo_id = r.promo_id
  JOIN day_prices d ON d.product_id = r.applicable_products AND d.day BETWEEN p.valid_from AND p.valid_to),
back AS (
  SELECT transaction_id, return_product_id AS product_id, sum(quantity) AS units
  FROM (SELECT DISTINCT return_id, transaction_id, return_product_id, quantity FROM return_quantities)
  WHERE quantity > 0 GROUP BY ALL),
bought AS (SELECT transaction_id, product_id, sum(quantity) AS units FROM lines WHERE quantity > 0 GROUP BY ALL),
step1 AS (
  SELECT s.*, d.price, d.tax_rate, coalesce(r.discount, 0.0) AS discount,
         CAST(ROUND(try_cast(CAST(d.price AS VARCHAR) AS DECIMAL(22,2)) * s.quantity, 2) AS DECIMAL(22,2)) AS gross
  FROM sold s JOIN day_prices d ON d.product_id = s.product_id AND d.day = s.day
  LEFT JOIN running r ON r.product_id = s.product_id AND r.day = s.day AND r.membership_level = s.membership_level),
step2 AS (
  SELECT *, CAST(ROUND(gross * try_cast(CAST(discount AS VARCHAR) AS DECIMAL(14,10)), 2) AS DECIMAL(22,2)) AS discount_amount FROM step1),
step3 AS (
  SELECT *, CAST(ROUND((gross - discount_amount) * try_cast(CAST(tax_rate AS VARCHAR) AS DECIMAL(14,10)), 2) AS DECIMAL(22,2)) AS tax_amount FROM step2),
step4 AS (SELECT *, CAST(gross - discount_amount + tax_amount AS DECIMAL(22,2)) AS total FROM step3),
dated AS (
  SELECT t.*, CASE WHEN t.total IS NULL THEN NULL WHEN k.units IS NULL OR b.units IS NULL THEN 0
    ELSE sign(t.total) * ((2 * abs(CAST(t.total * 100 AS HUGEINT)) * least(k.units, b.units) + b.units) // (2 * b.units)) END AS refund_cents
  FROM step4 t
  LEFT JOIN back k ON k.transaction_id = t.transaction_id AND k.product_id = t.product_id
  LEFT JOIN bought b ON b.transaction_id = t.transaction_id AND b.product_id = t.product_id)
"""

PRICE_LINES_BY_PURCHASE_DAY_SQL = _DATED_LINES_SQL + """
SELECT transaction_id, customer_id, product_id, day, membership_level, geographic_region, quantity, price, tax_rate, discount,
       CAST(discount_amount AS DOUBLE) AS discount_amount, CAST(tax_amount AS DOUBLE) AS tax_amount,
       CAST(total AS DOUBLE) AS total_price_after_discount_tax, refund_cents / 100.0 AS refund_amount,
       CAST(total * 100 - refund_cents AS DOUBLE) / 100.0 AS kept_amount
FROM dated
"""

PROMOTION_UPLIFT_SQL = _DATED_LINES_SQL + """
, periods AS (SELECT DISTINCT promo_id, valid_from, valid_to FROM promotion_periods WHERE valid_from <= valid_to),
promoted AS (SELECT DISTINCT promo_id, applicable_products AS product_id FROM rules),
ends AS (SELECT min(day) AS first_day, max(day) AS last_day FROM dated),
found AS (
  SELECT p.promo_id, p.valid_from, p.valid_to, d.membership_level,
         coalesce(sum(total * 100 - refund_cents) FILTER (WHERE d.day < p.valid_from), 0) / 100.0 AS sales_before,
         coalesce(sum(total * 100 - refund_cents) FILTER (WHERE d.day BETWEEN p.valid_from AND p.valid_to), 0) / 100.0 AS sales_during,
         coalesce(sum(total * 100 - refund_cents) FILTER (WHERE d.day > p.valid_to), 0) / 100.0 AS sales_after
  FROM periods p JOIN promoted USING (promo_id) JOIN dated d USING (product_id)
  WHERE d.day BETWEEN p.valid_from - 28 AND p.valid_to + 28
  GROUP BY ALL)
SELECT promo_id, valid_from, valid_to, membership_level, CAST(sales_before AS DOUBLE) AS sales_before,
       CAST(sales_during AS DOUBLE) AS sales_during, CAST(sales_after AS DOUBLE) AS sales_after,
       CASE WHEN sales_before > 0 AND least(valid_to, last_day) >= greatest(valid_from, first_day) THEN
         (sales_during / (least(valid_to, last_day) - greatest(valid_from, first_day) + 1))
         / (sales_before / (least(valid_from - 1, last_day) - greatest(valid_from - 28, first_day) + 1)) - 1 END AS uplift
FROM found, ends
"""
