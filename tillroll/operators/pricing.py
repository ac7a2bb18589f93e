"""The priced line-item fact.

One row per basket item, times every customer row with its customer_id,
times every product row with its product_id, times every promotion rule
for that product at exactly the customer's membership level (or one row
with discount 0 when none applies), times every return of that product
from that basket (or one row, not returned).

Fan-out is kept on purpose, as the published reports have always counted
it: two promotions for the same product and level duplicate a line and
both copies are summed (promotions never stack or compete), and a product
returned twice from one basket duplicates its line.  A return cancels every
line of that product in the basket, whatever the quantity, and the
return's customer is ignored.

Money is exact decimal rounded half away from zero to cents at each stage:
the unit price first, then the discount amount, the discounted amount, the
tax and the total.  A null quantity nulls the five amounts.

The steps are separate functions so that each can be tested and reused.
``priced_lines`` joins returns and customers to whole baskets, and products
with their promotions to the lines, so that the lines themselves are shuffled
only once.  Baskets without returns, which are most, aren't shuffled to find that
out.  None of the joins is forced to broadcast:
customers, products and returns all grow with the baskets.  Spark's
adaptive execution turns a join into a broadcast when the side it measured
at run time is small and splits the hot partitions of the store's guest
account or of best-selling products.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, as_double, cents, rate, round_cents
from tillroll.operators.few_matches import left_join_few
from tillroll.sources.tables import RetailTables

LINE_COLUMNS = ["transaction_id", "customer_id", "product_id", "date", "year", "quantity"]
CUSTOMER_COLUMNS = ["name", "membership_level", "geographic_region", "purchase_history"]
PRODUCT_COLUMNS = ["description", "attribute", "price", "tax_rate"]
AMOUNT_COLUMNS = [
    "total_price_before_discount_tax",
    "discount_amount",
    "total_price_after_discount",
    "tax_amount",
    "total_price_after_discount_tax",
    "total_price_after_discount_tax_return_check",
]
FACT_COLUMNS = (
    LINE_COLUMNS
    + CUSTOMER_COLUMNS
    + PRODUCT_COLUMNS
    + [
        "total_price_before_discount_tax",
        "discount",
        "discount_amount",
        "total_price_after_discount",
        "tax_amount",
        "total_price_after_discount_tax",
        "is_returned",
        "total_price_after_discount_tax_return_check",
    ]
)


def explode_line_items(transactions: DataFrame, *more: str) -> DataFrame:
    """One row per basket item; empty baskets and null product ids give none.

    ``more`` names further basket columns to carry along."""
    lines = transactions.select(
        "transaction_id", "customer_id", "date", "year", *more, F.inline("items")
    )
    return lines.where(F.col("product_id").isNotNull()).select(*LINE_COLUMNS, *more)


def join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name, level, region and history; lines of unknown
    customers drop out."""
    return lines.join(customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id", "inner")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's description, attributes, price and tax rate, and its
    promotion ``rules`` if given; lines of unknown products drop out."""
    rules = ["rules"] if "rules" in products.columns else []
    return lines.join(products.select("product_id", *PRODUCT_COLUMNS, *rules), "product_id", "inner")


def line_gross_amount(lines: DataFrame) -> DataFrame:
    """Unit price, rounded to cents, times quantity."""
    gross = round_cents(cents("price") * F.col("quantity"))
    return lines.withColumn("total_price_before_discount_tax", gross)


def with_promotion_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Products with the level and discount of each of their promotion rules in ``rules``."""
    rule = F.struct("membership_level", F.col("discount").alias("rule_discount"))
    by_product = rules.groupBy(F.col("applicable_products").alias("product_id")).agg(F.collect_list(rule).alias("rules"))
    return products.join(by_product, "product_id", "left")


def join_promotions(lines: DataFrame) -> DataFrame:
    """Attach the discount of every rule for the line's product at exactly
    the customer's membership level (case and spaces count).

    The product has brought its ``rules`` along, so lines aren't shuffled again.
    Adds ``rule_discount``, null when no rule applies.  Levels are not
    inherited: Gold does not receive Silver's promotions.
    """
    applicable = F.filter("rules", lambda r: r["membership_level"] == F.col("membership_level"))
    return lines.withColumn("rule_discount", F.explode_outer(applicable["rule_discount"])).drop("rules")


def line_discount(lines: DataFrame) -> DataFrame:
    """The rule's rate (0 without one), its amount and the discounted amount."""
    gross = F.col("total_price_before_discount_tax")
    discount = F.coalesce(F.col("rule_discount"), F.lit(0.0))
    amount = round_cents(gross * rate(discount))
    return lines.withColumns(
        {
            "discount": discount,
            "discount_amount": amount,
            "total_price_after_discount": round_cents(gross - amount),
        }
    ).drop("rule_discount")


def line_tax(lines: DataFrame) -> DataFrame:
    """Tax on the discounted amount, and the amount with tax."""
    net = F.col("total_price_after_discount")
    tax = round_cents(net * rate("tax_rate"))
    return lines.withColumns(
        {"tax_amount": tax, "total_price_after_discount_tax": round_cents(net + tax)}
    )


def return_counts(returns: DataFrame) -> DataFrame:
    """Number of return rows per (basket, product) key."""
    return returns.groupBy(
        "transaction_id", F.col("return_product_id").alias("product_id")
    ).agg(F.count("*").alias("return_count"))


def with_returned_products(transactions: DataFrame, returns: DataFrame) -> DataFrame:
    """Baskets with the number of returns of each returned product in ``returned``."""
    counts = return_counts(returns.where("return_product_id IS NOT NULL")).groupBy("transaction_id")
    returned = F.map_from_entries(F.collect_list(F.struct("product_id", "return_count"))).alias("returned")
    return left_join_few(transactions, counts.agg(returned), ["transaction_id"])


def join_returns(lines: DataFrame) -> DataFrame:
    """Give a line with a ``return_count`` of n as n copies, one for each return,
    and a line without returns once; adds ``return_marker``."""
    copies = F.sequence(F.lit(1), F.greatest(F.col("return_count"), F.lit(1)).cast("int"))
    marker = F.when(F.col("return_count") > 0, True)
    return lines.withColumn("copy", F.explode(copies)).drop("copy").withColumn("return_marker", marker)


def line_return_adjustment(lines: DataFrame) -> DataFrame:
    """Flag returned lines and zero their kept amount; tax and total stay."""
    returned = F.col("return_marker").isNotNull()
    kept = F.when(returned, F.lit(0).cast(MONEY)).otherwise(F.col("total_price_after_discount_tax"))
    return lines.withColumns(
        {"is_returned": returned, "total_price_after_discount_tax_return_check": kept}
    ).drop("return_marker")


def customer_lines(tables: RetailTables, *more: str) -> DataFrame:
    """Basket items with their customer's columns, and ``more`` basket columns.

    Customers are joined to whole baskets, which are fewer and smaller than their items."""
    baskets = tables.transactions.select("transaction_id", "customer_id", "date", "year", *more, "items")
    return baskets.transform(join_customers, tables.customers).transform(explode_line_items, *more, *CUSTOMER_COLUMNS)


def price_lines(lines: DataFrame, tables: RetailTables) -> DataFrame:
    """Gross amount, discount and tax of lines that have their customer's columns.

    Every join is a plain one: Spark broadcasts a side that it measures to be
    small enough, and shuffles both otherwise.
    """
    return (
        lines.transform(join_products, with_promotion_rules(tables.products, tables.promotions))
        .transform(join_promotions)
        .transform(line_gross_amount)
        .transform(line_discount)
        .transform(line_tax)
    )


def lines_before_returns(tables: RetailTables, *more: str) -> DataFrame:
    """Priced lines with discount and tax but no returns applied yet, and ``more`` basket columns."""
    return price_lines(customer_lines(tables, *more), tables)


def lines_with_return_counts(tables: RetailTables, *more: str) -> DataFrame:
    """Priced lines with ``return_count``, the number of returns of the line's product from its basket.

    Returns are joined to whole baskets, before their items are taken apart."""
    baskets = with_returned_products(tables.transactions, tables.returns)
    count = F.coalesce(F.try_element_at("returned", F.col("product_id")), F.lit(0))
    lines = customer_lines(replace(tables, transactions=baskets), "returned", *more)
    return price_lines(lines.withColumn("return_count", count).drop("returned"), tables)


def lines_with_returns(tables: RetailTables, *more: str) -> DataFrame:
    """The fact with exact amounts, ``return_count`` and ``more`` basket columns."""
    return lines_with_return_counts(tables, *more).transform(join_returns).transform(line_return_adjustment)


def priced_lines(tables: RetailTables) -> DataFrame:
    """The fact with amounts kept as exact decimals, for further aggregation."""
    return lines_with_returns(tables).select(*FACT_COLUMNS)


def publish_amounts(fact: DataFrame) -> DataFrame:
    """Cast the decimal amounts of a fact to doubles, for publication."""
    return fact.withColumns({c: as_double(c) for c in AMOUNT_COLUMNS if c in fact.columns})


def priced_line_items(tables: RetailTables) -> DataFrame:
    """The published fact: 22 columns, amounts as doubles."""
    return publish_amounts(priced_lines(tables))


def discount_view(fact: DataFrame) -> DataFrame:
    """Every priced line with its discount columns; no line is filtered out."""
    return fact


def returns_view(fact: DataFrame) -> DataFrame:
    """Every priced line with its return columns, unreturned lines included."""
    return fact


# Oracle SQL (DuckDB dialect) for the loaders and the decimal fact, over
# views named after the landed tables.  Report SQL appends a final SELECT
# to this WITH list.  Doubles are read through their shortest text form so
# that 1.005 rounds to 1.01, as in the Spark code.
PRICED_LINES_SQL_CTE = r"""
WITH
cust AS (
  SELECT customer_id, name, membership_level, geographic_region, purchase_history
  FROM customers
  WHERE customer_id IS NOT NULL AND name IS NOT NULL AND membership_level IS NOT NULL
    AND geographic_region IS NOT NULL AND purchase_history IS NOT NULL),
prod AS (
  SELECT product_id, description, attribute, price, tax_rate
  FROM products
  WHERE product_id IS NOT NULL AND description IS NOT NULL AND attribute IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND tax_rate IS NOT NULL AND NOT isnan(tax_rate)),
rules AS (
  SELECT promo_id, description, discount, unnest(applicable_products) AS applicable_products,
         membership_level
  FROM promotions
  WHERE promo_id IS NOT NULL AND description IS NOT NULL AND discount IS NOT NULL
    AND NOT isnan(discount) AND applicable_products IS NOT NULL AND membership_level IS NOT NULL),
tx AS (
  SELECT transaction_id, customer_id, date, items,
         CAST(year(try_strptime(nullif(regexp_extract(date,
              '^\s*(\d{4}-\d{2}-\d{2})(?:[T ].*|\s*)$', 1), ''), '%Y-%m-%d')) AS INTEGER) AS year,
         try_strptime(nullif(regexp_extract(date,
              '^\s*(\d{4}-\d{2}-\d{2})(?:[T ].*|\s*)$', 1), ''), '%Y-%m-%d')::DATE AS day
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL
    AND items IS NOT NULL),
rets AS (
  SELECT transaction_id, customer_id, return_product_id
  FROM return_products
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND return_product_id IS NOT NULL),
lines AS (
  SELECT tx.transaction_id, tx.customer_id, tx.date, tx.year, tx.day,
         it.product_id AS product_id, it.quantity AS quantity
  FROM tx, unnest(tx.items) AS u(it)
  WHERE it.product_id IS NOT NULL),
joined AS (
  SELECT l.transaction_id, l.customer_id, l.product_id, l.date, l.year, l.day, l.quantity,
         c.name, c.membership_level, c.geographic_region, c.purchase_history,
         p.description, p.attribute, p.price, p.tax_rate,
         CAST(ROUND(try_cast(CAST(p.price AS VARCHAR) AS DECIMAL(22,2)) * l.quantity, 2)
              AS DECIMAL(22,2)) AS gross
  FROM lines l
  JOIN cust c ON l.customer_id = c.customer_id
  JOIN prod p ON l.product_id = p.product_id),
discounted AS (
  SELECT j.*, coalesce(r.discount, 0.0) AS discount,
         CAST(ROUND(j.gross * try_cast(CAST(coalesce(r.discount, 0.0) AS VARCHAR)
              AS DECIMAL(14,10)), 2) AS DECIMAL(22,2)) AS discount_amount
  FROM joined j
  LEFT JOIN rules r
    ON r.applicable_products = j.product_id AND r.membership_level = j.membership_level),
netted AS (
  SELECT d.*, CAST(ROUND(d.gross - d.discount_amount, 2) AS DECIMAL(22,2)) AS net
  FROM discounted d),
taxed AS (
  SELECT n.*, CAST(ROUND(n.net * try_cast(CAST(n.tax_rate AS VARCHAR) AS DECIMAL(14,10)), 2)
              AS DECIMAL(22,2)) AS tax
  FROM netted n),
totalled AS (
  SELECT t.*, CAST(ROUND(t.net + t.tax, 2) AS DECIMAL(22,2)) AS total FROM taxed t),
fact AS (
  SELECT a.transaction_id, a.customer_id, a.product_id, a.date, a.year, a.day, a.quantity,
         a.name, a.membership_level, a.geographic_region, a.purchase_history,
         a.description, a.attribute, a.price, a.tax_rate,
         a.gross AS total_price_before_discount_tax, a.discount, a.discount_amount,
         a.net AS total_price_after_discount, a.tax AS tax_amount,
         a.total AS total_price_after_discount_tax,
         (m.transaction_id IS NOT NULL) AS is_returned,
         CASE WHEN m.transaction_id IS NOT NULL THEN CAST(0 AS DECIMAL(22,2)) ELSE a.total END
           AS total_price_after_discount_tax_return_check
  FROM totalled a
  LEFT JOIN rets m ON m.transaction_id = a.transaction_id AND m.return_product_id = a.product_id)
"""

PRICED_LINE_ITEMS_SQL = PRICED_LINES_SQL_CTE + """
SELECT transaction_id, customer_id, product_id, date, year, quantity, name, membership_level,
       geographic_region, purchase_history, description, attribute, price, tax_rate,
       CAST(total_price_before_discount_tax AS DOUBLE) AS total_price_before_discount_tax,
       discount,
       CAST(discount_amount AS DOUBLE) AS discount_amount,
       CAST(total_price_after_discount AS DOUBLE) AS total_price_after_discount,
       CAST(tax_amount AS DOUBLE) AS tax_amount,
       CAST(total_price_after_discount_tax AS DOUBLE) AS total_price_after_discount_tax,
       is_returned,
       CAST(total_price_after_discount_tax_return_check AS DOUBLE)
         AS total_price_after_discount_tax_return_check
FROM fact
"""
