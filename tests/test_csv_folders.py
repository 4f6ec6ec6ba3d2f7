"""Tests for reading CSV folders as deliveries. The malformed records are synthetic test data."""

from __future__ import annotations

import gzip
import re
from pathlib import Path
from random import Random

import pytest

from tests.building import (
    make_valid_tables,
    customer,
    order,
    product,
    record,
    make_review,
)
from tests.comparing import assert_same_rows, collect_columns
from tillroll import open_shop
from tillroll.ingest.folders import LINES_PER_FILE, read_csv_folders
from tillroll.ingest.loads import csv_load_customers, csv_load_products
from tillroll.ingest.reload import csv_full_reload
from tillroll.ingest.structure import check_file_structure
from tillroll.plans.exports import export_tables
from tillroll.schema import CUSTOMERS, ORDERS, PRODUCTS, REVIEWS

FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = re.compile(rf"{FIELD}(?:,{FIELD})*+(?=\r?(?:\n|\Z))")


def parse_records_sequentially(text: str) -> list[str]:
    """Split text into CSV records in order, falling back to a single line where no valid record matches."""
    records, offset = [], 0
    while offset < len(text):
        match = RECORD_PATTERN.match(text, offset)
        end = (text + "\n").index("\n", match.end() if match else offset)
        records.append(text[offset:end].removesuffix("\r"))
        offset = end + 1
    return [text for text in records if text]


def write_file(path: Path, lines: list[str], ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(text + ending for text in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def collect_lines(deliveries) -> list[str]:
    return [row.line for row in deliveries.lines.orderBy("line_id").collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_partitions(
    spark, configure, tmp_path, ending
):
    rng = Random(1)
    records = [
        record(
            make_review(n, review_text="".join(rng.choices('ab,"\n\n\ré', k=n % 40)))
        )
        for n in range(300)
    ]
    write_file(
        tmp_path / "north" / "reviews.csv",
        [",".join(REVIEWS.columns), *records],
        ending,
    )
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    assert collect_lines(read_csv_folders(spark, str(tmp_path))) == records


def test_random_quoting_matches_sequential_parser(spark, configure, tmp_path):
    rng = Random(2)
    samples = [
        "".join(rng.choices(["a", ",", '"', ',"', '",', "\n", "\n", "\r\n"], k=3000))
        for _ in range(3)
    ]
    for index, sample in enumerate(samples):
        write_file(tmp_path / f"orders_{index}.csv", [f"order_id\n{sample}"], ending="")
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    expected = [
        text for sample in samples for text in parse_records_sequentially(sample)
    ]
    assert collect_lines(read_csv_folders(spark, str(tmp_path))) == expected


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    lines = [
        record(order(1)),
        '2,1,"cut off',
        *(record(order(n, shipping_city="a, b")) for n in range(3, 9)),
        '9,5"',
    ]
    write_file(tmp_path / "orders.csv", [",".join(ORDERS.columns), *lines])
    assert collect_lines(read_csv_folders(spark, str(tmp_path))) == lines


def test_truncated_record_does_not_affect_following_multiline_records(spark, tmp_path):
    valid_records = [
        record(customer(n, address="1 Test Lane\nFlat 2")) for n in range(100)
    ]
    write_file(
        tmp_path / "customers.csv",
        [",".join(CUSTOMERS.columns), '999,"cut off', *valid_records],
        "\r\n",
    )
    verdict_counts = (
        csv_load_customers(spark, read_csv_folders(spark, str(tmp_path)))
        .groupBy("verdict")
        .count()
    )
    assert dict(verdict_counts.collect()) == {"ok": 100, "malformed": 1}


def test_record_can_span_any_number_of_lines(spark, tmp_path):
    records = [
        record(make_review(1, review_text="x\n" * 150_000)),
        record(make_review(2)),
    ]
    write_file(tmp_path / "reviews.csv", [",".join(REVIEWS.columns), *records])
    assert collect_lines(read_csv_folders(spark, str(tmp_path))) == records


def test_files_map_to_delivery_by_folder_and_table_by_name(spark, tmp_path):
    write_file(
        tmp_path / "a+b [é] 5%" / "orders.csv",
        ["\ufeff", " ", '"order_id","status"', "1,x", "", "2,y"],
        "\r\n",
    )
    write_file(tmp_path / "a+b [é] 5%" / "order_items_2.csv", ["order_item_id"])
    write_file(tmp_path / "east" / "invoices.csv", ["invoice_id", "1"])
    deliveries = read_csv_folders(spark, str(tmp_path))
    assert_same_rows(
        deliveries.files.collect(),
        [
            (1, "a+b [é] 5%", "order_items", "order_items_2.csv", "order_item_id"),
            (2, "a+b [é] 5%", "orders", "orders.csv", "order_id,status"),
        ],
    )
    assert_same_rows(
        deliveries.lines.collect(),
        [(2 * LINES_PER_FILE + 4, 2, "1,x"), (2 * LINES_PER_FILE + 6, 2, "2,y")],
    )


def test_every_file_is_loaded_or_reported_and_unread_file_blocks_its_table(
    spark, tmp_path
):
    names = ["products.csv", "products_2.CSV", "Products_3.csv", "products_4.csv.gz"]
    for index, name in enumerate(names):
        write_file(
            tmp_path / name, [",".join(PRODUCTS.columns), record(product(index))]
        )
    for name in ("customers.csv", "customers_2.xlsx", "notes.txt"):
        write_file(tmp_path / name, [",".join(CUSTOMERS.columns), record(customer(1))])
    write_file(tmp_path / "orders.csv", [])
    deliveries = read_csv_folders(spark, str(tmp_path))
    assert_same_rows(
        collect_columns(
            check_file_structure(deliveries).filter("finding <> 'no_file'"),
            "file_name",
            "finding",
            "blocks_load",
        ),
        [
            *((name, "ok", False) for name in [*names, "customers.csv"]),
            ("customers_2.xlsx", "unread", True),
            ("orders.csv", "missing_columns", True),
            ("notes.txt", "unrecognised", False),
        ],
    )
    outcomes = csv_full_reload(spark, deliveries).filter("outcome <> 'skipped'")
    assert_same_rows(
        collect_columns(outcomes, "outcome", "rows_loaded"),
        [("loaded", 4), ("failed", 0)],
    )


def test_only_latest_export_in_folder_is_loaded(spark, build_shop, tmp_path):
    for products in (
        [product(1, name="OLD"), product(2, name="DELETED")],
        [product(1, name="NEW")],
    ):
        export_tables(
            open_shop(
                spark, build_shop(**make_valid_tables() | {"products": products})
            ),
            str(tmp_path / "north"),
        )
    loaded_df = csv_load_products(spark, read_csv_folders(spark, str(tmp_path)))
    assert collect_columns(loaded_df, "delivery", "name", "verdict") == [
        ("north", "NEW", "ok")
    ]
