"""The shop's data model: tables, column types, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. The first column is the primary key."""

    name: str
    types: Mapping[str, str]
    date_column: str | None = None
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    repeats: bool = False
    """Whether the table is loaded by appending and may therefore contain exact duplicate rows."""

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def unique(self) -> list[str]:
        return [self.id, *self.also_unique]

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to ``parent``. Its column has the same name as the parent's primary key."""

    child: Table
    parent: Table

    @property
    def name(self) -> str:
        return f"{self.child.name}_{self.parent.name}"


PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "subcategory": "string",
        "price": "double",
        "cost": "double",
        "stock_quantity": "int",
        "supplier": "string",
        "created_date": "date",
    },
    date_column="created_date",
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "country": "string",
        "registration_date": "date",
    },
    date_column="registration_date",
    optional=("phone",),
    also_unique=("email",),
)

ORDERS = Table(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "payment_method": "string",
        "shipping_address": "string",
        "shipping_city": "string",
        "shipping_state": "string",
        "shipping_zip": "string",
        "shipping_country": "string",
        "total_amount": "double",
    },
    date_column="order_date",
    repeats=True,
)

LINES = Table(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "discount": "double",
        "line_total": "double",
    },
    repeats=True,
)

REVIEWS = Table(
    "reviews",
    {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_text": "string",
        "review_date": "date",
    },
    date_column="review_date",
    repeats=True,
)

# Listed in load order: parent tables come before their children.
SHOP_TABLES = (PRODUCTS, CUSTOMERS, ORDERS, LINES, REVIEWS)

FOREIGN_KEYS = (
    ForeignKey(ORDERS, CUSTOMERS),
    ForeignKey(LINES, ORDERS),
    ForeignKey(LINES, PRODUCTS),
    ForeignKey(REVIEWS, PRODUCTS),
    ForeignKey(REVIEWS, CUSTOMERS),
)

ORDER_CHANGES = Table(
    "order_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
        **ORDERS.types,
    },
    repeats=True,
)

CSV_FILES = Table(
    "csv_files",
    {
        "file_id": "bigint",
        "delivery": "string",
        "table_name": "string",
        "file_name": "string",
        "header_line": "string",
    },
)

CSV_LINES = Table(
    "csv_lines", {"line_id": "bigint", "file_id": "bigint", "line": "string"}
)

SENTIMENT_WORDS = Table("sentiment_words", {"word": "string", "score": "int"})


def get_parent_tables(table: Table) -> list[Table]:
    return [key.parent for key in FOREIGN_KEYS if key.child is table]


def topological_generations(tables: Iterable[Table]) -> list[list[Table]]:
    """Group the tables and all their ancestors so that each table's parents are in earlier groups."""
    pending = set(tables)
    for table in reversed(SHOP_TABLES):
        if table in pending:
            pending.update(get_parent_tables(table))
    generations = []
    while pending:
        generations.append(
            [
                table
                for table in SHOP_TABLES
                if table in pending and pending.isdisjoint(get_parent_tables(table))
            ]
        )
        pending.difference_update(generations[-1])
    return generations
