"""Builders for small test exports. Rows have valid defaults, so tests override only the relevant columns.

All names, emails, phone numbers and addresses here are synthetic.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schema import (
    CSV_FILES,
    CSV_LINES,
    ORDER_CHANGES,
    ORDERS,
    SENTIMENT_WORDS,
    SHOP_TABLES,
)
from tillroll.sources.shop import export_name

TABLES = {
    table.name: table
    for table in (*SHOP_TABLES, ORDER_CHANGES, CSV_FILES, CSV_LINES, SENTIMENT_WORDS)
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def product(product_id: int, **values) -> dict:
    return {
        "product_id": product_id,
        "name": f"Product {product_id}",
        "category": "Books",
        "subcategory": "Fiction",
        "price": 10.0,
        "cost": 7.0,
        "stock_quantity": 5,
        "supplier": "Paper, Ink & Co",
        "created_date": date(2024, 1, 1),
    } | values


def customer(customer_id: int, **values) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Kim",
        "last_name": f"Number{customer_id}",
        "email": f"kim{customer_id}@example.com",
        "phone": None,
        "address": "1 Test Lane",
        "city": "Testville",
        "state": "TX",
        "zip": "00501",
        "country": "USA",
        "registration_date": date(2024, 1, 1),
    } | values


def order(
    order_id: int,
    customer_id: int | None = 1,
    total_amount: float | None = 10.0,
    **values,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": date(2024, 6, 1),
        "status": "Completed",
        "payment_method": "Debit",
        "shipping_address": "1 Test Lane",
        "shipping_city": "Testville",
        "shipping_state": "TX",
        "shipping_zip": "00501",
        "shipping_country": "USA",
        "total_amount": total_amount,
    } | values


def line(
    order_item_id: int,
    order_id: int | None = 1,
    product_id: int | None = 1,
    total=10.0,
    **values,
) -> dict:
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "product_id": product_id,
        "quantity": 1,
        "unit_price": total,
        "discount": 0.0,
        "line_total": total,
    } | values


def make_review(
    review_id: int, product_id: int | None = 1, rating: int | None = 5, **values
) -> dict:
    return {
        "review_id": review_id,
        "product_id": product_id,
        "customer_id": 1,
        "rating": rating,
        "review_text": "Fine.",
        "review_date": date(2024, 7, 1),
    } | values


def make_order_change(
    change_id: int, change_type: str, order_id: int, changed_at: datetime, **values
) -> dict:
    after_image = (
        dict.fromkeys(ORDERS.columns) | {"order_id": order_id}
        if change_type == "delete"
        else order(order_id)
    )
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "published_at": changed_at,
    }
    return metadata | after_image | values


def record(row: Mapping, columns: Sequence[str] | None = None) -> str:
    """Serialise a row as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[column] for column in columns or row)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_file(
    delivery: str,
    table_name: str,
    rows: Sequence[Mapping | str],
    header: Sequence[str] | None = None,
) -> dict:
    """Build a CSV file entry for a delivery. Rows may be mappings or raw CSV lines."""
    header = header or TABLES[table_name].columns
    lines = [row if isinstance(row, str) else record(row, header) for row in rows]
    return {
        "delivery": delivery,
        "table_name": table_name,
        "header_line": ",".join(header),
        "lines": lines,
    }


def make_delivery_tables(*files: Mapping) -> dict[str, list[dict]]:
    """Build the ``csv_files`` and ``csv_lines`` tables for the given files. File and line ids start at 1."""
    file_rows = [
        file | {"file_id": file_id, "file_name": f"file{file_id}.csv"}
        for file_id, file in enumerate(files, 1)
    ]
    lines = [
        {"file_id": file["file_id"], "line": text}
        for file in file_rows
        for text in file["lines"]
    ]
    return {
        "csv_files": file_rows,
        "csv_lines": [
            row | {"line_id": line_id} for line_id, row in enumerate(lines, 1)
        ],
    }


def make_valid_tables() -> dict[str, list[dict]]:
    """Build a minimal shop dataset that passes every validation rule."""
    return {
        "products": [product(1)],
        "customers": [customer(1)],
        "orders": [order(1)],
        "order_items": [line(1)],
        "reviews": [make_review(1)],
    }


def append_rows(folder: Path | str, **tables: Sequence[Mapping]) -> None:
    """Append the rows to each named table as one new Parquet file."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in TABLES[name].types.items()
            ]
        )
        export_dir = Path(folder) / export_name(TABLES[name])
        export_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores names that start with an underscore, so a running stream never reads a partially written file.
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), export_dir / "_unfinished"
        )
        (export_dir / "_unfinished").rename(export_dir / f"{uuid.uuid4().hex}.parquet")


def write_shop(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all exports and return their folder. Unspecified tables are written empty."""
    append_rows(folder, **dict.fromkeys(TABLES, ()) | tables)
    return str(folder)
