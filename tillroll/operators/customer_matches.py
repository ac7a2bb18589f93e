"""Customers registered under more than one id: nearly equal names and much the same purchase history.

Comparing all customers with all is out of the question, and so is comparing all who
share a common name or a popular product.  Two rows meet only if they agree in both
ways at once:

* Names up to ``max_edits`` edits apart: cut one name into ``max_edits + 1`` pieces and at least
  one of them stands unchanged in the other, shifted by no more than the edits.
* Histories that share half of all their products: with products in one order, rarest
  first, they also share one of the first half.

No match is lost by this; what meets is then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import stored

LEAST_SHARED = 2


def _customer_rows(customers: DataFrame) -> DataFrame:
    """Distinct customers with a name and enough products, the name in lower case with single spaces."""
    name = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    products = F.array_sort(F.array_distinct(F.array_compact("purchase_history")))
    rows = customers.select("customer_id", name.alias("name"), products.alias("products")).distinct()
    return rows.where((F.col("name") != "") & (F.size("products") >= LEAST_SHARED)).withColumn("row", F.monotonically_increasing_id())


def _rarest_products(rows: DataFrame) -> DataFrame:
    """(row, product): the products of which a matching history has at least one among its own."""
    held = rows.select("row", F.explode("products").alias("product"))
    holders = held.groupBy("product").agg(F.count("*").alias("holders"))
    ordered = held.join(holders, "product").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("holders", "product"))).alias("ordered"))
    n = F.size("ordered")
    shared = F.greatest(F.lit(LEAST_SHARED), F.ceil(n / 2).cast("int"))
    return ordered.select("row", F.explode(F.slice("ordered", 1, n - shared + 1)).alias("item")).select("row", "item.product")


def _piece_bounds(length: Column, piece: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a name that is ``length`` characters long."""
    start, end = (F.floor(length * i / pieces).cast("int") for i in (piece, piece + 1))
    return start, end - start


def _own_pieces(max_edits: int) -> Column:
    """The pieces of a name, each with its number and the name's length."""
    length = F.char_length("name")
    found = []
    for piece in range(max_edits + 1):
        start, size = _piece_bounds(length, piece, max_edits + 1)
        found.append(F.struct(length.alias("length"), F.lit(piece).alias("piece"), F.substring("name", start + 1, size).alias("part")))
    return F.array(*found)


def _possible_pieces(max_edits: int) -> Column:
    """What the pieces of a name that is as long or up to ``max_edits`` shorter can be, if it is near this one."""
    found = []
    for shorter in range(max_edits + 1):
        length = F.char_length("name") - shorter
        for piece in range(max_edits + 1):
            start, size = _piece_bounds(length, piece, max_edits + 1)
            for shift in range(-max_edits, max_edits + 1):
                part = F.when(start + shift >= 0, F.substring("name", start + shift + 1, size))
                found.append(F.struct(length.alias("length"), F.lit(piece).alias("piece"), part.alias("part")))
    return F.array_distinct(F.filter(F.array(*found), lambda p: p["part"].isNotNull()))


def customer_identity_matches(customers: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of ids that seem to be one customer: customer_a < customer_b, name_edits, shared_products.

    Two rows match if their names are at most ``max_edits`` characters apart (added, removed
    or replaced) and their histories share two products or more and at least half of all in either.
    Case, extra spaces, repeated rows and null products make no difference; accents do.
    An id on several rows matches by any of them, with the fewest edits and the most
    shared products.  Rows with an empty name match nothing.
    """
    rows = stored(_customer_rows(customers), "customer-rows")
    items = stored(_rarest_products(rows), "rarest-products").join(rows.select("row", "name"), "row")
    shorter = items.select(F.col("row").alias("row_a"), "product", F.explode(_own_pieces(max_edits)).alias("key"))
    longer = items.select(F.col("row").alias("row_b"), "product", F.explode(_possible_pieces(max_edits)).alias("key"))
    met = shorter.join(longer, ["product", "key"]).where("row_a != row_b").select("row_a", "row_b").distinct()

    for x in "ab":
        met = met.join(rows.select(*(F.col(c).alias(f"{c}_{x}") for c in rows.columns)), f"row_{x}")
    edits = F.levenshtein("name_a", "name_b", max_edits)
    shared = F.size(F.array_intersect("products_a", "products_b"))
    pairs = met.where("customer_id_a != customer_id_b").select(
        F.least("customer_id_a", "customer_id_b").alias("customer_a"),
        F.greatest("customer_id_a", "customer_id_b").alias("customer_b"),
        edits.alias("edits"),
        shared.alias("shared"),
        (F.size("products_a") + F.size("products_b") - shared).alias("joint"),
    )
    matching = pairs.where(f"edits >= 0 AND shared >= {LEAST_SHARED} AND 2 * shared >= joint")
    return matching.groupBy("customer_a", "customer_b").agg(F.min("edits").alias("name_edits"), F.max("shared").alias("shared_products"))


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.
CUSTOMER_IDENTITY_MATCHES_SQL = """
, people AS (
  SELECT DISTINCT customer_id, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS name,
         list_sort(list_distinct(purchase_history)) AS products
  FROM cust),
pairs AS (
  SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b,
         len(list_intersect(a.products, b.products)) AS shared, len(a.products) + len(b.products) AS held
  FROM people a JOIN people b ON a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 1 AND list_has_any(a.products, b.products)
  WHERE a.name != '' AND b.name != '')
SELECT customer_a, customer_b, CAST(min(CASE WHEN name_a = name_b THEN 0 ELSE 1 END) AS INTEGER) AS name_edits, CAST(max(shared) AS INTEGER) AS shared_products
FROM pairs
WHERE shared >= 2 AND 2 * shared >= held - shared AND (name_a = name_b OR EXISTS (
  -- One edit at place i: what stands before it is equal, and so is what stands after it.
  SELECT 1 FROM range(0, greatest(length(name_a), length(name_b))) AS t(i)
  WHERE left(name_a, i) = left(name_b, i) AND (
    substr(name_a, i + 2) = substr(name_b, i + 2) OR substr(name_a, i + 1) = substr(name_b, i + 2) OR substr(name_a, i + 2) = substr(name_b, i + 1))))
GROUP BY ALL
"""
