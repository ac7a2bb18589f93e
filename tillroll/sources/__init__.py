"""Reading the five retail tables, their declared schemas and landed files."""

from tillroll.sources.schemas import (
    declared_schema_columns,
    read_declared_schemas,
    read_schema_file,
    schema_from_json,
)
from tillroll.sources.tables import (
    TABLES,
    RetailTables,
    drop_incomplete_rows,
    explode_promotions,
    load_customers,
    load_products,
    load_promotion_rules,
    load_returns,
    load_sources,
    load_transactions,
    read_raw,
    scan_declared,
    scan_json,
    table_path,
    transaction_year,
)

__all__ = [
    "declared_schema_columns",
    "read_declared_schemas",
    "read_schema_file",
    "schema_from_json",
    "TABLES",
    "RetailTables",
    "drop_incomplete_rows",
    "explode_promotions",
    "load_customers",
    "load_products",
    "load_promotion_rules",
    "load_returns",
    "load_sources",
    "load_transactions",
    "read_raw",
    "scan_declared",
    "scan_json",
    "table_path",
    "transaction_year",
]
