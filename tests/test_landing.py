"""Landed lines parse like a line-by-line JSON reader with the declared schema."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tillroll.plans import folder_queries as q
from tillroll.sources import tables


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str_or_none(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _item(v):
    if not isinstance(v, dict):
        return None
    return (_str_or_none(v.get("product_id")), _int_or_none(v.get("quantity")))


def _record(obj):
    items = obj.get("items")
    items = [_item(x) for x in items] if isinstance(items, list) else None
    return (
        _str_or_none(obj.get("transaction_id")),
        _str_or_none(obj.get("customer_id")),
        _str_or_none(obj.get("date")),
        None if items is None else tuple(items),
    )


def _parse(value):
    if re.fullmatch(r"\s*", value):
        return "blank", []
    body = re.sub(r"\s*,$", "", value.strip())
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparsable", []
    if isinstance(doc, dict):
        return "parsed", [_record(doc)]
    if isinstance(doc, list):
        return "parsed", [_record(x) for x in doc if isinstance(x, dict)]
    return "unparsable", []


def _complete(rec):
    return all(v is not None for v in rec)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_and_rejects_match_line_by_line_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines = tables.read_raw(spark, root, "landing_lines").collect()
    accepted, rejected = Counter(), {}
    for line in lines:
        kind, recs = _parse(line.value)
        good = [r for r in recs if _complete(r)]
        for r in good:
            accepted[(line.file_name,) + r] += 1
        if not good:
            rejected[(line.file_name, line.line_no)] = "incomplete" if kind == "parsed" else kind
    got = q.parse_landing_transactions(spark, root).collect()
    got_bag = Counter(
        (
            r.file_name,
            r.transaction_id,
            r.customer_id,
            r.date,
            tuple((i.product_id, i.quantity) if i is not None else None for i in r["items"]),
        )
        for r in got
    )
    assert got_bag == accepted
    got_rej = {(r.file_name, r.line_no): r.reason for r in q.landing_rejects(spark, root).collect()}
    assert got_rej == rejected


def test_declared_schema_columns_list_nested_types(spark, sf001):
    rows = {(r.table_name, r.position): r for r in q.declared_schema_columns(spark, sf001).collect()}
    assert rows[("transactions", 4)].column_name == "items"
    assert rows[("transactions", 4)].data_type == "array<struct<product_id:string,quantity:int>>"
    assert rows[("products", 3)].data_type == "struct<brand:string,model:string,color:string>"
    assert rows[("customers", 5)].data_type == "array<string>"
    assert len([k for k in rows if k[0] == "return_products"]) == 3


def test_declared_schema_columns_fail_on_bad_document(spark):
    # A made-up schema table whose second document is cut short.
    bad = spark.createDataFrame(
        [("ok", '{"type":"struct","fields":[]}'), ("broken", '{"type": "struct", "fie')],
        "table_name string, schema_json string",
    )
    from tillroll.sources.schemas import declared_schema_columns

    with pytest.raises(Exception):
        declared_schema_columns(bad).collect()


# Made-up landed lines: the record is the same, what stands around it differs.
GOOD = '{"transaction_id":"T1","customer_id":"C1","date":"2024-01-01","items":[{"product_id":"P1","quantity":2}]}'
NO_DATE = '{"transaction_id":"T1","customer_id":"C1","items":[]}'
