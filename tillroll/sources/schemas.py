"""Declared schemas.

Every input table is typed by an external schema document written in
Spark's StructType JSON form, never by inference.  The documents live
either in their own files or as rows of a ``source_schemas`` table
(``table_name``, ``schema_json``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def schema_from_json(text: str) -> StructType:
    """Parse one schema document; raise ValueError if it is not a struct type."""
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "struct":
        raise ValueError("schema document is not a struct type")
    return StructType.fromJson(doc)


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema document from a file (local or on the cluster's file system)."""
    text = spark.read.text(path, wholetext=True).first()
    if text is None:
        raise ValueError(f"empty schema file: {path}")
    return schema_from_json(text[0])


def read_declared_schemas(schema_table: DataFrame) -> dict[str, StructType]:
    """Schemas by table name from a ``source_schemas`` table.

    The table holds one small document per input table, so collecting it
    to the driver is bounded by the number of tables, not by the data.
    """
    rows = schema_table.select("table_name", "schema_json").collect()
    return {r["table_name"]: schema_from_json(r["schema_json"]) for r in rows}


_COLUMN = StructType(
    [
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("nullable", BooleanType()),
    ]
)


@F.udf(ArrayType(_COLUMN))
def _columns_of(schema_json):
    # Raises on a document that does not parse, failing the job.
    schema = schema_from_json(schema_json)
    return [
        (i, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(schema.fields, start=1)
    ]


def declared_schema_columns(schema_table: DataFrame) -> DataFrame:
    """One row per table and top-level declared column.

    ``data_type`` is the column's type in lower-case DDL without spaces,
    nested types spelled out (``array<struct<product_id:string,quantity:int>>``).
    A document that does not parse fails the job.
    """
    return schema_table.select(
        "table_name", F.inline(_columns_of("schema_json"))
    ).select("table_name", "position", "column_name", "data_type", "nullable")
