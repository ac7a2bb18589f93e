"""Products that attract the same customers, in one basket or in several.

Counting shared customers means pairing up what each customer bought, and a
customer who bought nearly everything (a guest account, say) would pair all
products with all.  Pairs that count share at least ``min_customers`` customers, so
the ``min_customers - 1`` broadest ones can't make up such a pair alone.  They
form no pairs: each product notes which of them bought it, and pairs found through
the other customers add up those they share.  The counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchases(transactions: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) of all baskets."""
    return transactions.select("customer_id", F.explode("items.product_id").alias("product_id")).where("product_id IS NOT NULL").distinct()


def similar_products(bought: DataFrame, min_customers: int = 5, min_similarity: float = 0.1) -> DataFrame:
    """Pairs of products with enough customers in common: product_a < product_b, customers, similarity.

    ``bought`` is :func:`purchases` (read several times, so best stored).
    ``similarity`` is the cosine of the two sets of buyers: the shared customers over the
    geometric mean of both products' buyers.
    """
    width = bought.groupBy("customer_id").agg(F.count("*").alias("products"))
    broadest = F.broadcast(width.orderBy(F.desc("products"), "customer_id").limit(min_customers - 1).select("customer_id", F.lit(True).alias("broad")))
    marked = bought.join(broadest, "customer_id", "left")
    products = marked.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.collect_set(F.when(F.col("broad"), F.col("customer_id"))).alias("broad_buyers")
    )
    products = products.where(F.col("buyers") >= min_customers)
    items = marked.where("broad IS NULL").drop("broad").join(products.select("product_id", "buyers"), "product_id")
    left, right = (items.select("customer_id", F.col("product_id").alias(f"product_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    # No more customers can be shared than the smaller set has.
    reachable = F.least("buyers_a", "buyers_b") / F.sqrt(F.col("buyers_a") * F.col("buyers_b")) >= min_similarity
    pairs = left.join(right, "customer_id").where((F.col("product_a") < F.col("product_b")) & reachable)
    both = F.max(F.col("buyers_a") * F.col("buyers_b")).alias("buyers")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("others"), both)
    # The broadest customers add at most min_customers - 1: most pairs end here, before the look-ups.
    counted = counted.where((F.col("others") + (min_customers - 1)) / F.sqrt("buyers") >= min_similarity)
    for x in "ab":
        broad = products.select(F.col("product_id").alias(f"product_{x}"), F.col("broad_buyers").alias(f"broad_{x}"))
        counted = counted.join(broad, f"product_{x}")
    customers = F.col("others") + F.size(F.array_intersect("broad_a", "broad_b"))
    similarity = F.col("customers") / F.sqrt("buyers")
    found = counted.withColumn("customers", customers).withColumn("similarity", similarity)
    found = found.where((F.col("customers") >= min_customers) & (F.col("similarity") >= min_similarity))
    return found.select("product_a", "product_b", "customers", "similarity")


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.
SIMILAR_PRODUCTS_SQL = """
, bought AS (SELECT DISTINCT customer_id, product_id FROM lines),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, customers, customers / sqrt(a.n * b.n) AS similarity
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
WHERE customers / sqrt(a.n * b.n) >= 0.1
"""
