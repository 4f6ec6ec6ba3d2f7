"""Tests for the CLI, from loading CSV files to saving query results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    make_valid_tables,
    make_csv_file,
    make_delivery_tables,
    order,
    record,
)
from tests.comparing import collect_columns
from tillroll.cli import EXIT_GATE_FAILED, build_parser, main
from tillroll.jobs import JOBS, get_job_summary
from tillroll.sources.store import StoredTable

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_summary(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)
    assert all(summary.endswith(".") for _, summary in listed_jobs)


def test_help_includes_summary_for_every_job(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert get_job_summary(job) in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        ["cascading_purge", "in", "--output", "out", "--cutoff", "2025-02-03"]
    ).cutoff == date(2025, 2, 3)
    assert parse(
        ["weighted_category_draw", "in", "--chances", "0=3,0.1=1"]
    ).chances == {0.0: 3.0, 0.1: 1.0}
    assert (
        parse(["stream_order_state", "in", "--output", "out", "--follow"]).follow
        is True
    )
    assert parse(["cohort_outliers", "in", "--low", "65.5"]).low == 65.5


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["insights_report", "in"])
    assert "--output" in capsys.readouterr().err


def test_csv_files_are_loaded_and_then_queried(spark, tmp_path, capsys):
    (tmp_path / "north").mkdir()
    for name, rows in make_valid_tables().items():
        (tmp_path / "north" / f"{name}.csv").write_text(
            "\n".join([",".join(rows[0]), *map(record, rows)])
        )
    loaded_dir = str(tmp_path / "loaded")
    results_dir = str(tmp_path / "results")

    assert (
        main(["csv_full_reload", str(tmp_path / "north"), "--output", loaded_dir]) == 0
    )
    assert capsys.readouterr().out.count("|loaded ") == 5
    assert (
        main(
            [
                "monthly_revenue_trends",
                loaded_dir,
                "--delivery",
                "north",
                "--save",
                results_dir,
            ]
        )
        == 0
    )
    assert collect_columns(
        StoredTable(spark, results_dir, "monthly_revenue_trends").read(),
        "total_revenue",
    ) == [(10.0,)]
    with pytest.raises(SystemExit, match="nroth"):
        main(["monthly_revenue_trends", loaded_dir, "--delivery", "nroth"])
    with pytest.raises(SystemExit, match="--delivery"):
        main(["monthly_revenue_trends", loaded_dir])


def test_directory_without_csv_files_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="no CSV files"):
        main(["csv_file_structure", str(tmp_path)])


def test_failed_quality_gate_sets_exit_code(build_shop):
    assert (
        main(
            [
                "csv_file_structure",
                build_shop(
                    **make_delivery_tables(make_csv_file("north", "orders", []))
                ),
            ]
        )
        == EXIT_GATE_FAILED
    )


def test_query_reads_latest_snapshot_and_versions_lists_history(
    build_shop, tmp_path, capsys
):
    for total in (1.25, 7.75):
        main(
            [
                "deduplicated_snapshot",
                build_shop(orders=[order(1, 1, total)] * 2),
                "--output",
                str(tmp_path),
            ]
        )
    main(["seasonal_index", str(tmp_path)])
    assert "|7.75 " in capsys.readouterr().out
    main(["versions", str(tmp_path)])
    output_lines = capsys.readouterr().out.splitlines()
    assert f"superseded\t{tmp_path}/orders/v00000001" in output_lines
    assert f"current\t{tmp_path}/orders/v00000002" in output_lines
