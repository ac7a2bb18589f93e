"""Data-quality checks: rows the job drops, misprices or double counts.

Each check is a plain join or aggregation, so it runs at the scale of the
tables it checks.  Membership tests against another table are hash joins
on the key rather than collected lists of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import purchase_day, purchase_year

STANDARD_LEVELS = ("Bronze", "Silver", "Gold")


def _reasons(*pairs: tuple[Column, str]) -> Column:
    # Sorted distinct labels of the conditions that hold.
    labels = F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs])
    return F.array_sort(F.array_distinct(F.filter(labels, lambda x: x.isNotNull())))


def _known(ids: DataFrame, key: str, flag: str) -> DataFrame:
    return ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_reasons(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw basket rows with ``reasons``: why the job would drop or misprice each.

    ``customers`` and ``products`` are the loaded dimensions; a customer or
    product is known when its id occurs there exactly.  A good row has none.
    """
    # Rows that agree in this key only share a list of unknown products, in which
    # each row looks for its own items.
    row_key = F.xxhash64("transaction_id", "customer_id", "date", "received_at")
    unknown_products = (
        raw.select(row_key.alias("row_key"), F.explode("items.product_id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .join(_known(products, "product_id", "known"), "product_id", "left_anti")
        .groupBy("row_key")
        .agg(F.collect_set("product_id").alias("unknown_products"))
    )
    flagged = (
        raw.withColumn("row_key", row_key)
        .join(_known(customers, "customer_id", "customer_known"), "customer_id", "left")
        .join(unknown_products, "row_key", "left")
    )
    items = F.col("items")
    reasons = _reasons(
        (F.col("transaction_id").isNull(), "null_transaction_id"),
        (F.col("customer_id").isNull(), "null_customer_id"),
        (F.col("date").isNull(), "null_date"),
        (items.isNull(), "null_items"),
        (F.col("date").isNotNull() & purchase_year("date").isNull(), "bad_date"),
        (F.size(items) == 0, "empty_items"),
        (F.col("customer_id").isNotNull() & F.col("customer_known").isNull(), "unknown_customer"),
        (F.exists(items, lambda it: it["product_id"].isNull()), "null_product"),
        (F.arrays_overlap("items.product_id", "unknown_products"), "unknown_product"),
        (
            F.exists(items, lambda it: it["quantity"].isNull() | (it["quantity"] < 1)),
            "bad_quantity",
        ),
    )
    return flagged.select(*raw.columns, reasons.alias("reasons"))


def validate_transactions(
    raw: DataFrame, customers: DataFrame, products: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Part raw basket rows into good ones and a quarantine, stored in ``folder``.

    Returns the good rows, unchanged, and the quarantined ones as
    transaction_id, received_at and reasons.  Repeated rows stay repeated.
    """
    judged = with_reasons(raw, customers, products).withColumn("accepted", F.size("reasons") == 0)
    judged.write.partitionBy("accepted").parquet(folder)
    stored = raw.sparkSession.read.schema(judged.schema).parquet(folder)
    bad = stored.where(~F.col("accepted")).select("transaction_id", "received_at", "reasons")
    return stored.where("accepted").select(*raw.columns), bad


def invalid_products(raw: DataFrame) -> DataFrame:
    """Product rows whose price, tax rate or listing would break pricing.

    ``conflicting_listing``: another row with the same id has a different
    price or tax rate (null and NaN compared as values).
    """
    listings = (
        raw.select("product_id", "price", "tax_rate")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("listings"))
    )
    price, rate = F.col("price"), F.col("tax_rate")
    finite_price = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    finite_rate = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != float("inf"))
    # Precision below 38 keeps both sides at ten places when compared.
    exact = price.try_cast("decimal(28,10)")
    sub_cent = finite_price & (exact != F.round(exact, 2))
    reasons = _reasons(
        (price.isNull(), "null_price"),
        (price.isNotNull() & F.isnan(price), "nan_price"),
        (price.isNotNull() & ~F.isnan(price) & (price < 0), "negative_price"),
        (price == 0, "zero_price"),
        (sub_cent, "sub_cent_price"),
        (rate.isNull(), "null_tax_rate"),
        (rate.isNotNull() & F.isnan(rate), "nan_tax_rate"),
        (finite_rate & ((rate < 0) | (rate > 1)), "tax_rate_out_of_range"),
        (F.col("attribute").isNull(), "null_attribute"),
        (F.col("listings") > 1, "conflicting_listing"),
    )
    out = raw.join(listings, "product_id", "left").select("product_id", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def unmatched_line_items(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Items of loaded baskets that vanish from the fact: unknown customer,
    null or unknown product, or both."""
    items = transactions.select("transaction_id", "customer_id", F.inline("items"))
    flagged = items.join(_known(customers, "customer_id", "c_ok"), "customer_id", "left").join(
        _known(products, "product_id", "p_ok"), "product_id", "left"
    )
    no_customer = F.col("c_ok").isNull()
    no_product = F.col("p_ok").isNull()
    missing = (
        F.when(no_customer & no_product, F.lit("customer_and_product"))
        .when(no_customer, F.lit("customer"))
        .when(no_product, F.lit("product"))
    )
    return flagged.where(no_customer | no_product).select(
        "transaction_id", "customer_id", "product_id", "quantity", missing.alias("missing")
    )


def unmatched_returns(returns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Loaded returns that cancel no line, with the reason."""
    items = (
        transactions.select("transaction_id", F.explode("items.product_id").alias("return_product_id"))
        .where(F.col("return_product_id").isNotNull())
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    baskets = _known(transactions, "transaction_id", "basket_known")
    flagged = returns.join(items, ["transaction_id", "return_product_id"], "left").join(
        baskets, "transaction_id", "left"
    )
    reason = F.when(F.col("basket_known").isNull(), F.lit("unknown_transaction")).otherwise(
        F.lit("product_not_in_basket")
    )
    return flagged.where(F.col("matched").isNull()).select(
        "transaction_id", "customer_id", "return_product_id", reason.alias("reason")
    )


def return_customer_mismatch(returns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Loaded returns of a known basket filed under none of its customers."""
    basket_customers = transactions.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("basket_customer_ids")
    )
    joined = returns.join(basket_customers, "transaction_id")
    return joined.where(~F.array_contains("basket_customer_ids", F.col("customer_id"))).select(
        "transaction_id",
        "return_product_id",
        F.col("customer_id").alias("return_customer_id"),
        "basket_customer_ids",
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids on two or more rows of each raw table, with their distinct rows.

    The id is a table's first column.  Whole rows (every column) are
    compared with nulls equal to nulls: rows are first reduced to distinct
    rows with their counts, then to ids.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        per_id = (
            distinct_rows.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id"))
            .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
        )
        parts.append(per_id.select(F.lit(name).alias("table_name"), "id", "row_count", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """One row per group of re-sent copies, keeping the earliest arrival.

    Copies agree on id, customer, date and items (as ordered lists, nulls
    equal); rows sharing only an id stay apart.  Deduplicating the output
    again changes nothing.
    """
    keys = ["transaction_id", "customer_id", "date", "items"]
    return raw.groupBy(*keys).agg(F.min("received_at").alias("received_at"))


def overlapping_promotions(rules: DataFrame) -> DataFrame:
    """Product and level pairs covered by two or more promotion rules."""
    return (
        rules.where(F.col("applicable_products").isNotNull())
        .groupBy(F.col("applicable_products").alias("product_id"), "membership_level")
        .agg(
            F.count("*").alias("rules"),
            F.array_sort(F.collect_list("promo_id")).alias("promo_ids"),
            F.array_sort(F.collect_list("discount")).alias("discounts"),
        )
        .where(F.col("rules") >= 2)
    )


def canonical_level(level: Column) -> Column:
    """The standard level a string means after trimming and case folding."""
    folded = F.lower(F.regexp_replace(level, r"^\s+|\s+$", ""))
    out = None
    for name in STANDARD_LEVELS:
        cond = folded == F.lit(name.lower())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def nonstandard_membership_levels(customers: DataFrame, promotions: DataFrame) -> DataFrame:
    """Raw customer and promotion rows whose level is not exactly standard."""

    def pick(df: DataFrame, name: str, key: str) -> DataFrame:
        level = F.col("membership_level")
        bad = level.isNull() | ~level.isin(list(STANDARD_LEVELS))
        return df.where(bad).select(
            F.lit(name).alias("table_name"),
            F.col(key).alias("id"),
            "membership_level",
            canonical_level(level).alias("canonical_level"),
        )

    return pick(customers, "customers", "customer_id").unionByName(
        pick(promotions, "promotions", "promo_id")
    )


def purchase_history_drift(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers whose recorded purchase history differs from what they bought.

    Recorded and bought (customer, product) pairs, plus one marker row per
    loaded customer, are tagged and reduced in one aggregation per pair and
    one per customer, so only the differing products are ever gathered.
    """
    marks = customers.select(
        "customer_id",
        F.lit(None).cast("string").alias("product_id"),
        F.lit(0).alias("r"),
        F.lit(0).alias("b"),
        F.lit(1).alias("k"),
    )
    recorded = customers.select(
        "customer_id", F.explode("purchase_history").alias("product_id")
    ).where(F.col("product_id").isNotNull()).select(
        "customer_id", "product_id", F.lit(1).alias("r"), F.lit(0).alias("b"), F.lit(0).alias("k")
    )
    bought = fact.select(
        "customer_id", "product_id", F.lit(0).alias("r"), F.lit(1).alias("b"), F.lit(0).alias("k")
    )
    pairs = (
        marks.unionByName(recorded)
        .unionByName(bought)
        .groupBy("customer_id", "product_id")
        .agg(F.max("r").alias("r"), F.max("b").alias("b"), F.max("k").alias("k"))
    )
    product = F.col("product_id")
    per_customer = pairs.groupBy("customer_id").agg(
        F.max("k").alias("known"),
        F.array_sort(
            F.collect_list(F.when((F.col("b") == 1) & (F.col("r") == 0) & product.isNotNull(), product))
        ).alias("missing_from_history"),
        F.array_sort(
            F.collect_list(F.when((F.col("r") == 1) & (F.col("b") == 0) & product.isNotNull(), product))
        ).alias("never_bought"),
    )
    return per_customer.where(
        (F.col("known") == 1)
        & ((F.size("missing_from_history") > 0) | (F.size("never_bought") > 0))
    ).select("customer_id", "missing_from_history", "never_bought")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Basket rows landing per UTC day: late ones (purchase day more than one
    day earlier), undated ones, and the largest lateness."""
    rows = raw.select(utc_day("received_at").alias("landing_day"), purchase_day("date").alias("day"))
    lateness = F.datediff("landing_day", "day")
    return rows.groupBy("landing_day").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("day").isNotNull() & (lateness > 1), 1)).alias("late_rows"),
        F.count(F.when(F.col("day").isNull(), 1)).alias("undated_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


# Oracle SQL (DuckDB dialect), appended to the fact's WITH list from the
# pricing module (which defines the loaded tables cust, prod, rules, tx, rets).
_DAY_SQL = (
    "try_strptime(nullif(regexp_extract({c}, '^\\s*(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:[T ].*|\\s*)$', 1),"
    " ''), '%Y-%m-%d')::DATE"
)

VALIDATE_TRANSACTIONS_SQL = """
, t AS (SELECT row_number() OVER () AS rid, * FROM transactions),
unknown_product AS (
  SELECT DISTINCT rid FROM (SELECT rid, u.it.product_id AS pid FROM t, unnest(t.items) AS u(it))
  WHERE pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prod p WHERE p.product_id = pid)),
flagged AS (
  SELECT t.*, (t.customer_id IS NOT NULL AND NOT EXISTS
                 (SELECT 1 FROM cust c WHERE c.customer_id = t.customer_id)) AS unknown_customer,
         (u.rid IS NOT NULL) AS unknown_product
  FROM t LEFT JOIN unknown_product u USING (rid)),
reasoned AS (
  SELECT transaction_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
         list_sort(list_distinct(list_filter([
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' END,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN date IS NULL THEN 'null_date' END,
           CASE WHEN items IS NULL THEN 'null_items' END,
           CASE WHEN date IS NOT NULL AND """ + _DAY_SQL.format(c="date") + """ IS NULL
                THEN 'bad_date' END,
           CASE WHEN len(items) = 0 THEN 'empty_items' END,
           CASE WHEN unknown_customer THEN 'unknown_customer' END,
           CASE WHEN len(list_filter(items, lambda x: x.product_id IS NULL)) > 0 THEN 'null_product' END,
           CASE WHEN unknown_product THEN 'unknown_product' END,
           CASE WHEN len(list_filter(items, lambda x: x.quantity IS NULL OR x.quantity < 1)) > 0
                THEN 'bad_quantity' END], lambda x: x IS NOT NULL))) AS reasons
  FROM flagged)
SELECT * FROM reasoned WHERE len(reasons) > 0
"""

INVALID_PRODUCTS_SQL = """
, listings AS (SELECT product_id, count(*) AS n
               FROM (SELECT DISTINCT product_id, price, tax_rate FROM products) GROUP BY 1),
reasoned AS (
  SELECT p.product_id, list_sort(list_distinct(list_filter([
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN isnan(price) THEN 'nan_price' END,
    CASE WHEN NOT isnan(price) AND price < 0 THEN 'negative_price' END,
    CASE WHEN price = 0 THEN 'zero_price' END,
    CASE WHEN isfinite(price) AND try_cast(CAST(price AS VARCHAR) AS DECIMAL(38,10))
         <> CAST(try_cast(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2))
         THEN 'sub_cent_price' END,
    CASE WHEN tax_rate IS NULL THEN 'null_tax_rate' END,
    CASE WHEN isnan(tax_rate) THEN 'nan_tax_rate' END,
    CASE WHEN isfinite(tax_rate) AND (tax_rate < 0 OR tax_rate > 1) THEN 'tax_rate_out_of_range' END,
    CASE WHEN attribute IS NULL THEN 'null_attribute' END,
    CASE WHEN l.n > 1 THEN 'conflicting_listing' END], lambda x: x IS NOT NULL))) AS reasons
  FROM products p LEFT JOIN listings l ON l.product_id = p.product_id)
SELECT * FROM reasoned WHERE len(reasons) > 0
"""

UNMATCHED_LINE_ITEMS_SQL = """
, items AS (SELECT tx.transaction_id, tx.customer_id, u.it.product_id AS product_id,
                   u.it.quantity AS quantity
            FROM tx, unnest(tx.items) AS u(it)),
flagged AS (
  SELECT i.*, NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = i.customer_id) AS nc,
         (i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM prod p WHERE p.product_id = i.product_id))
           AS np
  FROM items i)
SELECT transaction_id, customer_id, product_id, quantity,
       CASE WHEN nc AND np THEN 'customer_and_product' WHEN nc THEN 'customer' ELSE 'product' END
         AS missing
FROM flagged WHERE nc OR np
"""

UNMATCHED_RETURNS_SQL = """
, items AS (SELECT DISTINCT tx.transaction_id, u.it.product_id AS product_id
            FROM tx, unnest(tx.items) AS u(it))
SELECT r.transaction_id, r.customer_id, r.return_product_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM tx WHERE tx.transaction_id = r.transaction_id)
            THEN 'unknown_transaction' ELSE 'product_not_in_basket' END AS reason
FROM rets r
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.transaction_id = r.transaction_id
                  AND i.product_id = r.return_product_id)
"""

RETURN_CUSTOMER_MISMATCH_SQL = """
, bc AS (SELECT transaction_id, list_sort(list(DISTINCT customer_id)) AS ids FROM tx GROUP BY 1)
SELECT r.transaction_id, r.return_product_id, r.customer_id AS return_customer_id,
       bc.ids AS basket_customer_ids
FROM rets r JOIN bc USING (transaction_id)
WHERE NOT list_contains(bc.ids, r.customer_id)
"""

DUPLICATE_KEYS_SQL = """
, c AS (SELECT 'customers' AS table_name, customer_id AS id, count(*) AS row_count,
               count(DISTINCT (customer_id, name, membership_level, geographic_region,
                               purchase_history)) AS distinct_rows
        FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2),
p AS (SELECT 'products', product_id, count(*),
             count(DISTINCT (product_id, description, attribute, price, tax_rate))
      FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2),
m AS (SELECT 'promotions', promo_id, count(*),
             count(DISTINCT (promo_id, description, discount, applicable_products, membership_level))
      FROM promotions WHERE promo_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2),
t AS (SELECT 'transactions', transaction_id, count(*),
             count(DISTINCT (transaction_id, customer_id, date, items, received_at))
      FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2)
SELECT * FROM c UNION ALL SELECT * FROM p UNION ALL SELECT * FROM m UNION ALL SELECT * FROM t
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, date, items,
       CAST(min(received_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
FROM transactions GROUP BY ALL
"""

OVERLAPPING_PROMOTIONS_SQL = """
SELECT applicable_products AS product_id, membership_level, count(*) AS rules,
       list_sort(list(promo_id)) AS promo_ids, list_sort(list(discount)) AS discounts
FROM rules WHERE applicable_products IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

NONSTANDARD_MEMBERSHIP_LEVELS_SQL = """
, raw AS (SELECT 'customers' AS table_name, customer_id AS id, membership_level FROM customers
          UNION ALL SELECT 'promotions', promo_id, membership_level FROM promotions)
SELECT table_name, id, membership_level,
       CASE lower(regexp_replace(membership_level, '^\\s+|\\s+$', '', 'g'))
         WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver' WHEN 'gold' THEN 'Gold' END
         AS canonical_level
FROM raw
WHERE membership_level IS NULL OR membership_level NOT IN ('Bronze', 'Silver', 'Gold')
"""

PURCHASE_HISTORY_DRIFT_SQL = """
, rec AS (SELECT DISTINCT customer_id, unnest(purchase_history) AS product_id FROM cust),
rec2 AS (SELECT * FROM rec WHERE product_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id FROM fact
           WHERE customer_id IN (SELECT customer_id FROM cust)),
ids AS (SELECT DISTINCT customer_id FROM cust),
diff AS (
  SELECT ids.customer_id,
         coalesce((SELECT list_sort(list(b.product_id)) FROM bought b
                   WHERE b.customer_id = ids.customer_id AND NOT EXISTS (
                     SELECT 1 FROM rec2 r WHERE r.customer_id = b.customer_id
                     AND r.product_id = b.product_id)), []) AS missing_from_history,
         coalesce((SELECT list_sort(list(r.product_id)) FROM rec2 r
                   WHERE r.customer_id = ids.customer_id AND NOT EXISTS (
                     SELECT 1 FROM bought b WHERE b.customer_id = r.customer_id
                     AND b.product_id = r.product_id)), []) AS never_bought
  FROM ids)
SELECT * FROM diff WHERE len(missing_from_history) > 0 OR len(never_bought) > 0
"""

LATE_ARRIVAL_REPORT_SQL = """
, r AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, """ + _DAY_SQL.format(
    c="date"
) + """ AS day FROM transactions)
SELECT landing_day, count(*) AS rows,
       count(*) FILTER (WHERE day IS NOT NULL AND date_diff('day', day, landing_day) > 1) AS late_rows,
       count(*) FILTER (WHERE day IS NULL) AS undated_rows,
       CAST(max(date_diff('day', day, landing_day)) AS INTEGER) AS max_lateness_days
FROM r GROUP BY 1
"""


def refund_lag_by_month(returns: DataFrame, transactions: DataFrame) -> DataFrame:
    """How long after purchase returns land, per UTC landing month.

    ``returns`` are loaded return rows with ``received_at``; a return is
    matched when its basket id has a loaded row with a valid purchase day
    (the earliest such day counts).  returns = return rows landing that
    month; matched_returns = those matched; avg_lag_days and max_lag_days =
    landing day minus purchase day over matched returns (null if none).
    """
    first_day = (
        transactions.select("transaction_id", purchase_day("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("day").alias("purchase_day"))
    )
    landed = returns.select(
        "transaction_id", utc_day("received_at").alias("landing_day")
    ).join(first_day, "transaction_id", "left")
    lag = F.datediff("landing_day", "purchase_day")
    return landed.groupBy(F.trunc("landing_day", "month").alias("month")).agg(
        F.count("*").alias("returns"),
        F.count("purchase_day").alias("matched_returns"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


REFUND_LAG_BY_MONTH_SQL = """
, first_day AS (
  SELECT transaction_id, min(""" + _DAY_SQL.format(c="date") + """) AS purchase_day
  FROM tx WHERE """ + _DAY_SQL.format(c="date") + """ IS NOT NULL GROUP BY 1),
landed AS (
  SELECT r.transaction_id, CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) AS landing_day
  FROM return_products r
  WHERE r.transaction_id IS NOT NULL AND r.customer_id IS NOT NULL
    AND r.return_product_id IS NOT NULL)
SELECT date_trunc('month', l.landing_day)::DATE AS month, count(*) AS returns,
       count(f.purchase_day) AS matched_returns,
       avg(date_diff('day', f.purchase_day, l.landing_day)) AS avg_lag_days,
       CAST(max(date_diff('day', f.purchase_day, l.landing_day)) AS INTEGER) AS max_lag_days
FROM landed l LEFT JOIN first_day f USING (transaction_id)
GROUP BY 1
"""


def refund_lag_by_product(returns: DataFrame, transactions: DataFrame) -> DataFrame:
    """How long after purchase each product comes back.

    ``returns`` are loaded return rows with ``received_at``.  A return is matched
    when a basket of its id with a valid purchase day holds the product; of
    several such baskets the earliest day counts.  One row per returned product:
    its return rows, how many are matched, and the mean and largest number of
    days from purchase to the return's landing (UTC) over the matched ones.
    """
    bought = (
        transactions.select("transaction_id", purchase_day("date").alias("day"), F.explode("items.product_id").alias("product_id"))
        .where("day IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("transaction_id", "product_id")
        .agg(F.min("day").alias("day"))
    )
    lag = F.datediff(utc_day("received_at"), "day")
    return (
        returns.withColumnRenamed("return_product_id", "product_id")
        .join(bought, ["transaction_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("returns"),
            F.count("day").alias("matched_returns"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
