"""Tests that appends, corrections, merges and backfills are idempotent and order-independent."""

from datetime import date

import pytest

from tests.building import (
    collect_column,
    make_correction_line,
    list_data_files,
    make_delivery_line,
    make_line,
    make_raw_df,
    silver,
    utc,
)
from tests.comparing import assert_same_rows
from tillhouse.operators import joins
from tillhouse.plans.incremental import (
    ProductMonthTotals,
    append_deliveries,
    apply_corrections,
    backfill_months,
)
from tillhouse.plans.retention import anonymise_inactive
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table


def test_append_deduplicates_lines_and_preserves_existing_files(spark, lake):
    first_batch = [
        make_delivery_line(1, 1),
        make_delivery_line(1, 1),
        make_delivery_line(3, 1),
    ]
    append_deliveries(make_raw_df(spark, first_batch), lake.silver(), 1)
    files_before = list_data_files(lake.silver())

    reopened_table = Lake(spark, lake.base).silver()
    second_batch = [
        make_delivery_line(1, 1, utc(2024, 4, 1)),
        make_delivery_line(1, 2),
        make_delivery_line(2, 1, sales="0"),
    ]
    append_deliveries(make_raw_df(spark, second_batch), reopened_table, 2)
    stored_rows = (
        reopened_table.read().select("delivery_id", "line_no", "load_run").collect()
    )
    assert_same_rows(stored_rows, [(1, 1, 1), (3, 1, 1), (1, 2, 2)])
    assert files_before < list_data_files(reopened_table)


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_late_stale_correction_does_not_overwrite_newer_or_restore_cancelled_order(
    spark, lake, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    table = lake.silver(partition_by=MONTH_KEY)
    existing_lines = [
        make_line(order_id="moved", order_date="2024-01-10"),
        make_line(order_id="cancelled", order_date="2024-02-10"),
        make_line(order_id=None, order_date="2024-02-11"),
        make_line(order_id="untouched", order_date="2023-05-01"),
    ]
    table.overwrite(silver(spark, existing_lines))
    unaffected_files = list_data_files(table, "Year=2023")

    older_ts = utc(2024, 4, 1)
    newer_ts = utc(2024, 4, 2)
    batches = [
        [
            make_correction_line(2, 1, newer_ts, order_id="moved", sales="1"),
            make_correction_line(
                4, 1, newer_ts, order_id="cancelled", order_quantity="0"
            ),
            make_correction_line(5, 1, newer_ts, order_id=None),
        ],
        [
            make_correction_line(9, 1, older_ts, order_id="moved", sales="99"),
            make_correction_line(2, 1, newer_ts, order_id="moved", sales="1"),
            make_correction_line(2, 2, newer_ts, order_id="moved", sales="2"),
            make_correction_line(3, 1, newer_ts, order_id="cancelled"),
            make_correction_line(6, 1, older_ts, order_id="unknown", sales="3"),
        ],
    ]
    for rows in batches:
        apply_corrections(make_raw_df(spark, rows), table)

    assert_same_rows(
        Lake(spark, lake.base)
        .silver()
        .read()
        .select("order_id", "month", "sales")
        .collect(),
        [("moved", 3, 1.0), ("moved", 3, 2.0), ("unknown", 3, 3.0)]
        + [(None, 2, 20.0), ("untouched", 5, 20.0)],
    )
    assert list_data_files(table, "Year=2023") == unaffected_files != set()


def test_replayed_or_stale_correction_does_not_rewrite_files(spark, lake):
    table = lake.silver(partition_by=MONTH_KEY).overwrite(silver(spark, [make_line()]))
    latest = make_correction_line(2, 1, utc(2024, 4, 2), sales="7")
    stale = make_correction_line(1, 1, utc(2024, 4, 1))
    apply_corrections(make_raw_df(spark, [latest]), table)
    files_after_merge = list_data_files(table)
    for rows in ([latest], [latest, stale]):
        apply_corrections(make_raw_df(spark, rows), table)
    assert list_data_files(table) == files_after_merge and collect_column(
        table.read(), "sales"
    ) == [7.0]


def test_anonymisation_preserves_line_and_customer_counts_and_is_idempotent(
    spark, lake
):
    # All names and notes are synthetic.
    def make_purchase(name, order_date):
        return make_line(
            customer_name=name, order_date=order_date, notes=f"Call {name}"
        )

    table = lake.silver(partition_by=MONTH_KEY)
    inactive_lines = [
        make_purchase("Ann", "2021-01-05"),
        make_purchase("Ann", "2022-12-31"),
        make_purchase("Bo", "2021-01-09"),
    ]
    table.overwrite(
        silver(
            spark,
            [
                *inactive_lines,
                make_purchase("Cy", "2021-01-05"),
                make_purchase("Cy", "2023-01-01"),
            ],
        )
    )
    recent_files = list_data_files(table, "Year=2023")
    anonymise_inactive(table, date(2023, 1, 1))

    customers = (
        table.read().groupBy("customer_name", "customer_age", "notes").count().collect()
    )
    assert_same_rows(
        [(name.split(":")[0], *rest) for name, *rest in customers],
        [
            ("anonymous", None, None, 2),
            ("anonymous", None, None, 1),
            ("Cy", 40.0, "Call Cy", 2),
        ],
    )
    files_after_first_run = list_data_files(table)
    anonymise_inactive(table, date(2023, 1, 1))
    assert set() < recent_files < files_after_first_run == list_data_files(table)


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, lake):
    table = lake.silver(partition_by=MONTH_KEY)
    table.overwrite(silver(spark, [make_line(order_date="2023-05-01")]))
    unaffected_files = list_data_files(table)
    for _ in range(3):
        table.append(silver(spark, [make_line()]))
    rows_before = table.read().collect()
    assert table.compact() == {"Year=2024/Month=3"}
    assert len(
        list_data_files(table) - unaffected_files
    ) == 1 and unaffected_files < list_data_files(table)
    assert_same_rows(table.read().collect(), rows_before)
    assert table.compact() == set()


@pytest.mark.parametrize("lost_stamp", ["journaled", "added"])
def test_retrying_interrupted_merge_does_not_double_count(
    spark, lake, monkeypatch, lost_stamp
):
    totals = ProductMonthTotals(lake)
    totals.start_from(silver(spark, [make_line(), make_line(product_name="Rope")]))
    first_batch = [
        make_delivery_line(1, 1),
        make_delivery_line(1, 2, product_name="Tent"),
    ]
    original_stamp = Table.stamp

    def fail_before_stamp(table, version):
        if version == lost_stamp:
            raise ConnectionError("made-up loss of the cluster")
        original_stamp(table, version)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "stamp", fail_before_stamp)
        totals.merge(make_raw_df(spark, first_batch))

    reopened_totals = ProductMonthTotals(Lake(spark, lake.base))
    for _ in range(2):
        reopened_totals.merge(
            make_raw_df(
                spark, [*first_batch, make_delivery_line(2, 1, product_name="Tent")]
            )
        )
    assert_same_rows(
        reopened_totals.read()
        .select("product_name", "quantity", "sales", "status")
        .collect(),
        [("Kettle", 4, 40.0, "updated"), ("Rope", 2, 20.0, "unchanged")]
        + [("Tent", 4, 40.0, "inserted")],
    )
