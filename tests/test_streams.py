"""Streams end in the same state whatever the order of arrival, the batch sizes and the stops on the way."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tests.building import (
    append_rows,
    make_order_change,
    make_valid_tables,
    line,
    order,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_columns
from tests.odd_shop import generate_dirty_tables
from tillroll.schema import ORDERS
from tillroll.sources import store
from tillroll.sources.store import KeyedTable, StoredTable
from tillroll.streaming import change_streams, duckdb_sql, order_streams, review_streams
from tillroll.streaming.runner import BATCH_BYTES, StreamJob

STREAMS = [
    (
        order_streams.stream_monthly_revenue,
        ["orders"],
        duckdb_sql.STREAM_MONTHLY_REVENUE_SQL,
    ),
    (
        order_streams.stream_order_reconciliation,
        ["orders", "order_items"],
        duckdb_sql.STREAM_ORDER_RECONCILIATION_SQL,
    ),
    (
        order_streams.stream_line_validation,
        ["order_items"],
        duckdb_sql.STREAM_LINE_VALIDATION_SQL,
    ),
    (
        change_streams.stream_order_state,
        ["order_changes"],
        duckdb_sql.STREAM_ORDER_STATE_SQL,
    ),
    (
        change_streams.stream_hourly_orders,
        ["order_changes"],
        duckdb_sql.STREAM_HOURLY_ORDERS_SQL,
    ),
    (
        review_streams.stream_product_ratings,
        ["reviews"],
        duckdb_sql.STREAM_PRODUCT_RATINGS_SQL,
    ),
]


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_stream_resumes_after_a_stop_between_writing_and_noting_a_batch(
    spark, build_shop, tmp_path, monkeypatch, job, streamed, sql
):
    tables = generate_dirty_tables(seed=3)
    source = build_shop(**tables | {name: tables[name][::3] for name in streamed})
    job(spark, source, str(tmp_path))

    write_version = store.write_version

    def write_then_stop(*arguments) -> None:
        write_version(*arguments)
        raise InterruptedError("stopped by the test")

    append_rows(source, **{name: tables[name][1::3] for name in streamed})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(store, "write_version", write_then_stop)
        job(spark, source, str(tmp_path))

    append_rows(
        source, **{name: tables[name][2::3] + tables[name][::2] for name in streamed}
    )
    assert_matches_sql(job(spark, source, str(tmp_path), batch_bytes=1), source, sql)


def test_a_problem_leaves_the_list_when_the_missing_rows_arrive(
    spark, build_shop, tmp_path
):
    source = build_shop()
    steps = [
        ({"order_items": [line(1, total=4.0)]}, [("no_order",)]),
        ({"orders": [order(1)]}, [("mismatch",)]),
        ({"order_items": [line(1, total=4.0), line(2, total=6.0)]}, []),
    ]
    for arriving, expected in steps:
        append_rows(source, **arriving)
        problems = order_streams.stream_order_reconciliation(
            spark, source, str(tmp_path)
        )
        assert collect_columns(problems, "problem") == expected


def test_reconciliation_sends_only_lines_through_the_shuffle_that_drops_repeats(
    spark, build_shop, monkeypatch
):
    started = []
    start = DataStreamWriter.start

    def start_and_note(writer: DataStreamWriter) -> StreamingQuery:
        started.append(start(writer))
        return started[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_note)
    source = build_shop(
        orders=map(order, range(50)), order_items=[line(1), line(1), line(2)]
    )
    order_streams.stream_order_reconciliation(spark, source)
    remembered = {
        state.operatorName: state.numRowsUpdated
        for state in started[0].recentProgress[0].stateOperators
    }
    assert remembered == {"dedupe": 2, "stateStoreSave": 50}


def test_reconciliation_counts_odd_rows_once_however_late_they_are_sent_again(
    spark, build_shop, tmp_path
):
    orders = [
        order(1),
        order(2, total_amount=None),
        order(3, total_amount=-5.0),
        order(4, total_amount=0.0),
    ]
    lines = [
        line(1, 1),
        line(2, 2),
        line(3, 4, total=None),
        line(4, None),
        line(5, 9, total=None),
    ]
    source = build_shop()
    for _ in range(2):
        append_rows(source, orders=orders * 2, order_items=lines * 2)
        assert_same_rows(
            order_streams.stream_order_reconciliation(
                spark, source, str(tmp_path)
            ).collect(),
            [
                (2, "mismatch", 1, 10.0, None),
                (3, "no_lines", 0, 0.0, -5.0),
                (9, "no_order", 1, 0.0, None),
            ],
        )


def test_split_scans_have_a_task_per_state_partition_only_while_the_job_runs(
    spark, build_shop, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    source = build_shop(orders=[order(0)])
    for number in range(1, 24):
        append_rows(source, orders=[order(number)])
    tasks = []
    job = StreamJob(spark, source, None, BATCH_BYTES)
    job.for_each_batch(
        "orders",
        job.read(ORDERS),
        lambda batch, _: tasks.append(batch.rdd.getNumPartitions()),
    )
    job.run(follow=False, split_scans=True)
    assert tasks == [24]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_each_line_lands_in_exactly_one_table(spark, build_shop, tmp_path):
    source = build_shop(
        **make_valid_tables() | {"order_items": [line(1), line(2, 99), line(2, 99)]}
    )
    order_streams.stream_line_validation(spark, source, str(tmp_path))
    valid, quarantine = (
        StoredTable(spark, str(tmp_path), name)
        for name in ("valid_lines", "quarantined_lines")
    )
    assert [row.asDict() for row in valid.read().collect()] == [line(1)]
    assert [row.asDict() for row in quarantine.read().collect()] == [
        line(2, 99) | {"verdict": "unknown_order"}
    ]


def test_late_changes_are_kept_apart(spark, build_shop, tmp_path):
    moment = datetime(2026, 3, 8, 2, 30)
    on_the_limit = make_order_change(
        1, "insert", 1, moment, published_at=moment + timedelta(hours=2)
    )
    late = make_order_change(
        2, "insert", 2, moment, published_at=moment + timedelta(hours=2, seconds=1)
    )
    source = build_shop(order_changes=[on_the_limit, late, late])
    hours = change_streams.stream_hourly_orders(
        spark, source, str(tmp_path), late_after_hours=2
    )
    assert_same_rows(hours.collect(), [(datetime(2026, 3, 8, 2), 1, 10.0, 0, 0, 1)])
    assert [
        row.asDict()
        for row in StoredTable(spark, str(tmp_path), "late_changes").read().collect()
    ] == [late]


def test_a_following_stream_takes_in_files_until_it_is_stopped(
    spark, build_shop, tmp_path
):
    source = build_shop()
    table = KeyedTable(
        spark,
        str(tmp_path),
        "monthly_totals",
        "year_month",
        "year_month string, order_count bigint",
    )
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            order_streams.stream_monthly_revenue,
            spark,
            source,
            str(tmp_path),
            follow=True,
        )
        try:
            for count in (1, 2):
                append_rows(source, orders=[order(count)])
                deadline = time.monotonic() + 120
                while collect_columns(table.read(), "order_count") != [(count,)]:
                    assert time.monotonic() < deadline and not running.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_columns(running.result(), "total_revenue") == [(20.0,)]
