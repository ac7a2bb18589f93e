"""Scans of landed JSON files and schema documents."""

import json
import os

import pytest

from tillroll.sources.schemas import read_schema_file, schema_from_json
from tillroll.sources.tables import scan_json

SCHEMA_DOC = {
    "type": "struct",
    "fields": [
        {"name": "transaction_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "customer_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "date", "type": "string", "nullable": True, "metadata": {}},
        {
            "name": "items",
            "type": {
                "type": "array",
                "elementType": {
                    "type": "struct",
                    "fields": [
                        {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
                        {"name": "quantity", "type": "integer", "nullable": True, "metadata": {}},
                    ],
                },
                "containsNull": True,
            },
            "nullable": True,
            "metadata": {},
        },
    ],
}

# Made-up basket records.
RECORDS = [
    {"transaction_id": "T1", "customer_id": "C1", "date": "2024-01-05", "items": [{"product_id": "P1", "quantity": 2}]},
    {"transaction_id": "T2", "customer_id": "C2", "date": "2024-01-06", "items": [{"product_id": "P2", "quantity": None}]},
    {"transaction_id": "T3", "customer_id": None, "date": "2024-01-07", "items": []},
]


def layouts():
    lines = "\n".join(json.dumps(r) for r in RECORDS)
    one_line = json.dumps(RECORDS)
    per_line = "[\n" + ",\n".join(json.dumps(r) for r in RECORDS) + "\n]"
    indented = json.dumps(RECORDS, indent=2)
    return {"json_lines": (lines, 2), "one_line_array": (one_line, 2), "object_per_line": (per_line, 2), "indented": (indented, 0)}


@pytest.mark.parametrize("layout", ["json_lines", "one_line_array", "object_per_line", "indented"])
def test_scan_json_layouts(spark, scratch_dir, layout):
    text, expected = layouts()[layout]
    path = os.path.join(scratch_dir, "transactions.json")
    with open(path, "w") as f:
        f.write(text)
    rows = scan_json(spark, path, schema_from_json(json.dumps(SCHEMA_DOC))).collect()
    assert len(rows) == expected
    if expected:
        # The record with a null customer is dropped; nested nulls stay.
        assert sorted(r.transaction_id for r in rows) == ["T1", "T2"]
        assert [r["items"][0]["quantity"] for r in rows if r.transaction_id == "T2"] == [None]


def test_scan_json_reads_a_folder_of_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed")
    os.makedirs(folder)
    for i, r in enumerate(RECORDS):
        with open(os.path.join(folder, f"part-{i}.json"), "w") as f:
            f.write(json.dumps(r) + "\n")
    rows = scan_json(spark, folder, schema_from_json(json.dumps(SCHEMA_DOC))).collect()
    assert sorted(r.transaction_id for r in rows) == ["T1", "T2"]


def test_schema_file_types_nested_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "schema_transactions.json")
    with open(path, "w") as f:
        json.dump(SCHEMA_DOC, f, indent=2)
    schema = read_schema_file(spark, path)
    assert schema.simpleString() == (
        "struct<transaction_id:string,customer_id:string,date:string,"
        "items:array<struct<product_id:string,quantity:int>>>"
    )


def test_unparsable_schema_document_fails():
    with pytest.raises(ValueError):
        schema_from_json('{"type": "array", "elementType": "string"}')
