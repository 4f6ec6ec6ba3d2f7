"""Generate shop test data with ties, nulls, duplicates, orphaned foreign keys and boundary values for every rule.

All names, emails and phone numbers are synthetic, and the CSV text is intentionally corrupted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.building import (
    TABLES,
    make_order_change,
    make_csv_file,
    customer,
    make_delivery_tables,
    line,
    order,
    product,
    record,
    make_review,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CATEGORIES = ["Electronics"] * 3 + [
    "Home & Garden",
    "Books",
    "Sports",
    "electronics ",
    "Boks",
    "",
    "～",
    "😀",
]
STATUSES = ["Completed"] * 12 + [
    "Returned",
    "Returned",
    "Processing",
    "Cancelled",
    "completed",
    "Completed ",
    "",
]
TEXTS = [
    "Great, GREAT lamp",
    "not great... bad!bad",
    'she said "bad", twice\r\nthen left',
    "ends in a backslash\\",
    "lone\rreturn",
    "\nstarts and ends with a break\n",
    "  padded\t",
    "naïve café 😀great😀 don't 4good",
    "#great",
    "null",
    '"',
    "",
    "good " * 3000,
]
BAD_FIELDS = [
    *[
        "",
        " 7",
        "7 ",
        "+7",
        "1e3",
        "1,5",
        "$5",
        ".5",
        "5.",
        "-0",
        "007",
        "1.005",
        "٣",
        "NaN",
        "7\n",
        "2147483648",
    ],
    *[
        "9223372036854775808",
        "2024-02-30",
        "2024-2-3",
        "2024-02-29",
        "2022-12-31",
        "2024-06-01 00:00",
        "0001-01-01",
    ],
]


def generate_dirty_tables(seed: int, hot_share: float = 0.0) -> dict[str, list[dict]]:
    """Generate all nine tables.

    ``hot_share`` adds skew: it is the fraction of foreign keys that reference one hot key, and the
    number of extra copies of a single row as a fraction of the row count.
    """
    rng = Random(seed)

    def generate_ids(count: int) -> list[int]:
        return [0, -7, 2**40, 2**62, *range(1, count - 3)]

    def sample_foreign_key(parent_ids: list[int]) -> int:
        if rng.random() < hot_share:
            return parent_ids[5]
        return (
            999_999
            if rng.random() < 0.03
            else parent_ids[int(len(parent_ids) * rng.random() ** 2 * 0.95)]
        )

    def sample_date() -> date:
        month_offset = rng.choice([0, 1, 2, 5, 11, 12, 13, 14, 17, 20, 23, 24, 25])
        month_start = date(2023 + month_offset // 12, month_offset % 12 + 1, 1)
        return month_start + timedelta(rng.choice([-1, 0, 0, 1, 14, 30, 31]))

    def add_noise(
        rows: list[dict], num_required_columns: int = 1, add_duplicates: bool = True
    ) -> list[dict]:
        rows = [
            row
            | {
                column: None
                for column in list(row)[num_required_columns:]
                if rng.random() < 0.06
            }
            for row in rows
        ]
        if add_duplicates:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * int(
                len(rows) * hot_share
            )
        return rng.sample(rows, len(rows))

    def generate_product(product_id: int) -> dict:
        price = rng.choice(
            [0.0, -5.0, 0.1, 0.35, 10.0, 10.0, 19.99, 1000.05, 12_345_678.9]
        )
        return product(
            product_id,
            name=rng.choice(TEXTS),
            category=rng.choice(CATEGORIES),
            subcategory=rng.choice(["Big", "Small"]),
            price=price,
            cost=round(
                price * rng.choice([0.5, 0.8, 0.7, 1, -0.1])
                + rng.choice([0, 0, 0.01, -0.01]),
                2,
            )
            + 0.0,
            stock_quantity=rng.choice([-3, 0, 7, 2**31 - 1]) if price < 2000 else 1,
            supplier=rng.choice(["North", "north", "South"]),
            created_date=sample_date(),
        )

    def generate_customer(customer_id: int) -> dict:
        emails = [
            f"u{rng.randrange(50)}@example.com",
            f" U{rng.randrange(50)}@EXAMPLE.com ",
            "a.b@c",
            "x@y@z.q",
        ]
        return customer(
            customer_id,
            first_name=rng.choice(["Kim", "KIM", "Émile", "Kim ", ""]),
            last_name=rng.choice(["Ode", "ode", "Ünal"]),
            email=rng.choices([*emails, "nothing", ""], [12, 6, 1, 1, 1, 1])[0],
            phone=rng.choice(
                [
                    f"555-01{rng.randrange(30)}",
                    f"(555) 01{rng.randrange(30)}",
                    "000",
                    "n/a",
                ]
            ),
            address=rng.choice(TEXTS),
            state=rng.choice(["TX", "tx ", " NY", "", " ", "\tTX"]),
            registration_date=sample_date(),
        )

    def generate_order(order_id: int) -> dict:
        return order(
            order_id,
            sample_foreign_key(customer_ids),
            rng.choice(
                [
                    0.0,
                    -20.0,
                    0.01,
                    0.1,
                    10.0,
                    10.0,
                    20.0,
                    33.35,
                    2500.0,
                    5000.0,
                    25_000.0,
                ]
            ),
            order_date=sample_date(),
            status=rng.choice(STATUSES),
            payment_method=rng.choice(
                ["Debit", "PayPal", "Credit Card", "pay pal", "Cash"]
            ),
            shipping_state=rng.choice(["TX", " tx", "NY", ""]),
        )

    def generate_order_item(order_item_id: int) -> dict:
        quantity = rng.choice([1, 1, 1, 2, 3, 0, -1, 1000])
        price = rng.choice([10.0, 10.0, 0.35, 19.99, 0.0])
        discount = rng.choice([0.0, 0.0, 0.0, 0.1, 0.2, 0.25, 0.07, 1.0, 1.5, -0.1])
        total = (
            round(
                quantity * price * (1 - discount)
                + rng.choice([0] * 7 + [0.01, -0.01, 0.02]),
                2,
            )
            + 0.0
        )
        values = {"quantity": quantity, "unit_price": price, "discount": discount}
        return line(
            order_item_id,
            sample_foreign_key(order_ids),
            sample_foreign_key(product_ids),
            total,
            **values,
        )

    def generate_review(review_id: int) -> dict:
        product_id = sample_foreign_key(product_ids)
        rating = rng.choice([1 + product_id % 5] * 8 + [0, 3, 4, 10])
        text = rng.choice(TEXTS + ["The lid is cracked"] * 5 * (rating <= 2))
        values = {
            "customer_id": sample_foreign_key(customer_ids),
            "review_text": text,
            "review_date": sample_date(),
        }
        return make_review(review_id, product_id, rating, **values)

    def generate_order_change(change_id: int) -> dict:
        # Daylight saving time starts on this date in the test session's time zone (2:00 jumps to 3:00).
        event_time = datetime(2026, 3, 8) + timedelta(
            hours=rng.randrange(5), seconds=rng.choice([0, 0, 0.6, 3599.9])
        )
        delay = timedelta(days=rng.choice([0, 0, 1]), microseconds=rng.choice([0, 1]))
        operation = rng.choice(["insert", "update", "update", "delete"])
        after_image = generate_order(
            sample_foreign_key(order_ids) + rng.choice([0, 0, 5000])
        )
        change = make_order_change(
            change_id,
            operation,
            after_image["order_id"],
            event_time,
            published_at=event_time + delay,
        )
        return change if operation == "delete" else change | after_image

    product_ids = generate_ids(50)
    customer_ids = generate_ids(90)
    order_ids = generate_ids(300)
    reviews = add_noise([generate_review(review_id) for review_id in generate_ids(250)])
    reposted_reviews = [
        row | {"review_id": 1000 + index} for index, row in enumerate(reviews[:20])
    ]
    return {
        "products": add_noise(
            [generate_product(product_id) for product_id in product_ids],
            add_duplicates=False,
        ),
        "customers": add_noise(
            [generate_customer(customer_id) for customer_id in customer_ids],
            add_duplicates=False,
        ),
        "orders": add_noise([generate_order(order_id) for order_id in order_ids]),
        "order_items": add_noise(
            [generate_order_item(order_item_id) for order_item_id in generate_ids(900)]
        ),
        "reviews": reviews + reposted_reviews,
        "order_changes": add_noise(
            [generate_order_change(change_id) for change_id in generate_ids(200)],
            num_required_columns=5,
        ),
        "sentiment_words": [
            {"word": word, "score": score}
            for word, score in [("great", 3), ("bad", -2), ("café", 0)]
        ],
        **_generate_dirty_deliveries(rng, hot_share),
    }


def _generate_dirty_deliveries(rng: Random, hot_share: float) -> dict[str, list[dict]]:
    def generate_valid_tables() -> dict[str, list[dict]]:
        texts = [text for text in TEXTS if text]
        return {
            "products": [
                product(n, category=rng.choice(["Books", "Sports", "😀"]), cost=8.0)
                for n in range(12)
            ],
            "customers": [customer(n, address=rng.choice(texts)) for n in range(30)],
            "orders": [
                order(n, rng.randrange(30), status=rng.choice(STATUSES[:15]))
                for n in range(60)
            ],
            "order_items": [
                line(n, n % 60, rng.randrange(12), rng.choice([10.0, 0.335]))
                for n in range(150)
            ],
            "reviews": [
                make_review(n, n % 11, 1 + n % 4, review_text=rng.choice(texts))
                for n in range(60)
            ],
        }

    def generate_corrupt_lines(rows: list[dict], header: list[str]) -> list[str]:
        lines = [record(rows[1], header)] * int(len(rows) * hot_share)
        for row in rows:
            csv_line, column = record(row, header), rng.choice(header)
            variants = [
                csv_line[: rng.randrange(len(csv_line))],
                rng.choice(
                    [csv_line + ",", csv_line + '"', csv_line + "\r", "", csv_line]
                ),
                ",".join(
                    '"' + str(row[name] or "").replace('"', '""') + '"'
                    for name in header
                ),
                record(row | {column: rng.choice(rows)[column]}, header),
                *(
                    record(row | {column: field}, header)
                    for field in rng.sample(BAD_FIELDS, 4)
                ),
            ]
            lines += rng.sample(variants, 2) + [csv_line] * (rng.random() < 0.85)
        return rng.sample(lines, len(lines))

    files = [
        make_csv_file("clean", table, rows)
        for table, rows in generate_valid_tables().items()
    ]
    files += [
        make_csv_file("", table, rows[:5] if table == "products" else [])
        for table, rows in generate_valid_tables().items()
    ]
    for table, rows in generate_valid_tables().items():
        columns = TABLES[table].columns
        for header, file_rows in ((columns, rows[::2]), (columns[::-1], rows[1::2])):
            files.append(
                make_csv_file(
                    "Zoë's shop/2 =*",
                    table,
                    generate_corrupt_lines(file_rows, header),
                    header,
                )
            )
        files.append(
            make_csv_file(
                "late fault", table, rows + rows[:1] if table == "order_items" else rows
            )
        )
        if table != "reviews":
            header = [
                name
                for name in columns
                if name not in ("phone", "status", "order_date")
            ]
            files.append(make_csv_file("incomplete", table, rows, header))
    files.append(make_csv_file("strange", "invoices", ["1,2"], ["invoice_id", "total"]))
    tables = make_delivery_tables(*files)
    tables["csv_lines"].append(
        {"line_id": -1, "file_id": 999, "line": record(product(1))}
    )
    rng.shuffle(tables["csv_lines"])
    return tables
