"""Typed scans and the five loaders.

A loader reads one table with its declared schema (undeclared columns such
as ``received_at`` are never read), then drops incomplete rows: a row goes
if any declared top-level column is null or, for a double, NaN.  Nulls
inside lists and structs, empty lists and empty strings stay, and values are
neither trimmed nor case-folded.  Tables are bags: repeated rows and
repeated ids stay.

Tables are found under a root folder as ``<root>/<name>.parquet``; JSON
inputs are read in line mode, so JSON Lines files and one-line arrays both
give one row per record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import purchase_year
from tillroll.sources.schemas import read_declared_schemas

TABLES = ("customers", "products", "promotions", "transactions", "return_products")
SCHEMA_TABLE = "source_schemas"


@dataclass(frozen=True)
class RetailTables:
    """The five loaded inputs of the pricing job.

    ``promotions`` holds promotion rules (one row per promotion and
    applicable product) and ``transactions`` carries the derived ``year``.
    """

    customers: DataFrame
    products: DataFrame
    promotions: DataFrame
    transactions: DataFrame
    returns: DataFrame


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as landed, every column included."""
    return spark.read.parquet(table_path(root, name))


def scan_declared(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Scan ``path`` typed by ``schema``; only declared columns are read."""
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def drop_incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, for doubles) in any top-level column."""
    return df.na.drop(how="any", subset=columns or df.columns)


def scan_json(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read a JSON file or folder in line mode with a declared schema.

    Each line is one record, or one record per element of a one-line
    array.  A record with a missing or null declared column is dropped.
    """
    return drop_incomplete_rows(scan_declared(spark, path, schema, fmt="json", **options))


_SCHEMA_CACHE: dict[tuple[str, int], dict[str, StructType]] = {}


def _schemas(spark: SparkSession, root: str, schemas: dict[str, StructType] | None):
    if schemas is not None:
        return schemas
    path = table_path(root, SCHEMA_TABLE)
    # Schema documents change rarely; re-read them only when the file does.
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    key = (fs.makeQualified(jpath).toString(), int(fs.getFileStatus(jpath).getModificationTime()))
    if key not in _SCHEMA_CACHE:
        _SCHEMA_CACHE[key] = read_declared_schemas(spark.read.parquet(path))
    return _SCHEMA_CACHE[key]


def _load(spark, root, name, schemas, fmt) -> DataFrame:
    schema = _schemas(spark, root, schemas)[name]
    df = scan_declared(spark, table_path(root, name, fmt), schema, fmt=fmt)
    return drop_incomplete_rows(df, [f.name for f in schema.fields])


def load_customers(
    spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The customer dimension: declared columns of complete customer rows."""
    return _load(spark, root, "customers", schemas, fmt)


def load_products(
    spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The product dimension.  A NaN price or rate, or a null attribute
    struct, drops the row; a null brand inside the struct does not."""
    return _load(spark, root, "products", schemas, fmt)


def explode_promotions(promotions: DataFrame) -> DataFrame:
    """One rule per promotion and applicable product.

    ``applicable_products`` then holds a single product id.  An empty list
    gives no rule, a null element a rule with a null product, and a product
    listed twice two rules.
    """
    cols = [c if c != "applicable_products" else F.explode("applicable_products").alias(c) for c in promotions.columns]
    return promotions.select(*cols)


def load_promotion_rules(
    spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Complete promotion rows unnested into one rule per applicable product."""
    return explode_promotions(_load(spark, root, "promotions", schemas, fmt))


def transaction_year(transactions: DataFrame, date: Column | str = "date") -> DataFrame:
    """Add ``year``: the purchase year of ``date``, null when it names no day."""
    return transactions.withColumn("year", purchase_year(date))


def load_transactions(
    spark: SparkSession,
    root: str,
    schemas: dict[str, StructType] | None = None,
    fmt: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """Complete basket rows with their purchase ``year``.

    ``partitions`` deals the rows out to so many tasks, which helps if the
    table is one file that a single task has to read.
    """
    baskets = _load(spark, root, "transactions", schemas, fmt)
    return transaction_year(baskets.repartition(partitions) if partitions else baskets)


def load_returns(
    spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Complete return rows.  A return without a customer is dropped even
    though its customer is never used when pricing."""
    return _load(spark, root, "return_products", schemas, fmt)


def load_sources(
    spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None, fmt: str = "parquet"
) -> RetailTables:
    """Load all five inputs of the pricing job from ``root``."""
    schemas = _schemas(spark, root, schemas)
    return RetailTables(
        customers=load_customers(spark, root, schemas, fmt),
        products=load_products(spark, root, schemas, fmt),
        promotions=load_promotion_rules(spark, root, schemas, fmt),
        transactions=load_transactions(spark, root, schemas, fmt),
        returns=load_returns(spark, root, schemas, fmt),
    )


# Oracle SQL (DuckDB dialect) for the loaders, appended to the pricing
# module's WITH list, where the loaded tables are defined.
LOAD_CUSTOMERS_SQL = "SELECT * FROM cust"
LOAD_PRODUCTS_SQL = "SELECT * FROM prod"
LOAD_PROMOTION_RULES_SQL = "SELECT * FROM rules"
LOAD_TRANSACTIONS_SQL = "SELECT transaction_id, customer_id, date, items, year FROM tx"
LOAD_RETURNS_SQL = "SELECT * FROM rets"
