"""End-to-end tests that invoke the CLI as a scheduler would."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    arrow,
    collect_column,
    make_correction_line,
    make_delivery_line,
    make_line,
    write_bronze_export,
    utc,
)
from tests.comparing import assert_same_rows
from tillhouse.catalog import all_queries, all_reports
from tillhouse.cli import main
from tillhouse.plans import gold
from tillhouse.sources.lake import Lake


def write_parquet_file(path: Path, rows: list[dict]) -> str:
    pq.write_table(arrow(rows), path)
    return str(path)


def test_lists_all_reports(capsys):
    main(["list", "--reports"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_reports()
    )


def test_query_writes_result_to_output_path(spark, awkward_tables, tmp_path):
    main(
        ["query", "reject_counts", awkward_tables, "--output", str(tmp_path / "funnel")]
    )
    assert pq.read_table(tmp_path / "funnel")["rule_no"].to_pylist() == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_builds_appends_corrects_and_republishes_lake(spark, lake, tmp_path, capsys):
    january_line = make_line(order_id="0", order_date="2024-01-10", sales="1")
    write_bronze_export(
        lake,
        [january_line, make_line(), make_line(order_id="2"), make_line(sales="-4")],
    )
    main(["run", lake.base, "--by-month", "--version", "monday"])

    main(["reconcile", lake.base, "--output", str(tmp_path / "proof")])
    assert [
        tuple(row.values()) for row in pq.read_table(tmp_path / "proof").to_pylist()
    ] == [
        (2024, 1, 1, 0, 1, 1.0, 0.0, 1.0),
        (2024, 3, 3, 1, 2, 36.0, -4.0, 40.0),
    ]

    delivery_line = make_delivery_line(
        7, 1, order_id="3", order_date="3/6/2024", sales="300"
    )
    deliveries_path = write_parquet_file(
        tmp_path / "uploads", [delivery_line, delivery_line]
    )
    corrections_path = write_parquet_file(
        tmp_path / "fixes", [make_correction_line(1, 1, utc(2024, 4, 1), sales="4000")]
    )
    main(
        ["append", lake.base, deliveries_path, "--load-run", "1", "--date-styles", "us"]
    )
    main(["correct", lake.base, corrections_path])
    main(["compact", lake.base])
    assert "Compacted Year=2024/Month=3" in capsys.readouterr().out
    main(
        ["append", lake.base, deliveries_path, "--load-run", "2", "--date-styles", "us"]
    )

    write_bronze_export(
        lake,
        [
            make_line(order_id="0", order_date="2024-02-10", sales="2"),
            make_line(sales="99"),
        ],
    )
    main(["backfill", lake.base, "2024-01", "2024-02"])
    main(["publish", lake.base])
    monthly_sales = gold.MONTHLY.read(Lake(spark, lake.base)).drop("profit").collect()
    assert_same_rows(monthly_sales, [(2024, 2, 2.0), (2024, 3, 4320.0)])

    main(
        [
            "report",
            "customer_activity",
            lake.base,
            "--output",
            str(tmp_path / "customers"),
        ]
    )
    (customer,) = pq.read_table(tmp_path / "customers").to_pylist()
    assert (customer["orders"], customer["sales"]) == (4, 4322.0)


def test_replayed_delivery_does_not_revert_correction(spark, lake, tmp_path):
    rows = [
        make_delivery_line(1, 1),
        make_delivery_line(1, 2, order_id=None, sales="3"),
    ]
    deliveries_path = write_parquet_file(tmp_path / "uploads", rows)
    corrections_path = write_parquet_file(
        tmp_path / "fixes", [make_correction_line(1, 1, utc(2024, 4, 1), sales="7")]
    )
    replay_path = write_parquet_file(
        tmp_path / "again", [*rows, make_delivery_line(2, 1, order_id=None, sales="4")]
    )
    main(["append", lake.base, deliveries_path, "--load-run", "1"])
    main(["correct", lake.base, corrections_path])
    main(["append", lake.base, replay_path, "--load-run", "2"])
    assert sorted(collect_column(lake.silver().read(), "sales")) == [3.0, 4.0, 7.0]


def test_validates_deliveries_quarantines_rejects_and_anonymises_inactive_customers(
    spark, lake, tmp_path, capsys
):
    inactive_customer_line = make_line(customer_name="Gone", order_date="2021-05-01")
    write_bronze_export(
        lake, [make_line(), inactive_customer_line, make_line(sales="$7")]
    )
    main(["run", lake.base, "--by-month"])
    main(["quarantine", lake.base, "--output", str(tmp_path / "repairs")])
    assert pq.read_table(tmp_path / "repairs")["recovered_sales"].to_pylist() == [7.0]

    delivery_lines = [
        make_delivery_line(1, 1),
        make_delivery_line(2, 1),
        make_delivery_line(2, 2, ship_date="pending"),
    ]
    deliveries_path = write_parquet_file(tmp_path / "uploads", delivery_lines)
    main(["append", lake.base, deliveries_path, "--load-run", "1", "--screen"])
    assert "Refused delivery 2: ship date 'pending'" in capsys.readouterr().out

    main(["anonymise", lake.base, "2023-01-01"])
    stored_rows = Lake(spark, lake.base).silver().read().collect()
    assert_same_rows(
        [(row.customer_name.split(":")[0], row.delivery_id) for row in stored_rows],
        [("Ada Example", None), ("Ada Example", 1), ("anonymous", None)],
    )

    output_path = str(tmp_path / "customers")
    main(
        [
            "report",
            "customer_activity",
            lake.base,
            "--as-of",
            "2021-05-04",
            "--output",
            output_path,
        ]
    )
    assert pq.read_table(output_path)["recency_days"].to_pylist() == [3]
