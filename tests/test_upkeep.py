"""Test maintenance of gold tables, the star schema and silver data files."""

from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    list_data_files,
    make_delivery_line,
    make_line,
    make_raw_df,
    silver,
    utc,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tillhouse.plans import gold
from tillhouse.plans.incremental import apply_corrections
from tillhouse.plans.upkeep import append_by_receipt_date, silver_compaction
from tillhouse.schema import MONTH_KEY
from tillhouse.sources import tables
from tillhouse.specs import sql_for


def get_file_mtimes(lake):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.base).rglob("*")
        if path.is_file()
    }


def assert_gold_matches_rebuild(lake):
    silver_df = lake.silver().read()
    for table in gold.GOLD_TABLES:
        assert_same_rows(table.read(lake).collect(), table.compute(silver_df).collect())


def test_daily_appends_write_separate_files_per_receipt_date(spark, lake):
    rows = [
        make_delivery_line(n, 1, utc(2024, 3, 1 + n % 9, n % 24), notes=str(n % 9))
        for n in range(90)
    ]
    table = lake.silver(partition_by=MONTH_KEY)
    append_by_receipt_date(make_raw_df(spark, rows * 2), table)
    notes_per_file = sorted(
        pq.read_table(path)["Notes"].to_pylist() for path in list_data_files(table)
    )
    assert notes_per_file == [[str(day)] * 10 for day in range(9)]
    assert table.read().columns == silver(spark, [make_line()]).columns


@pytest.mark.parametrize("target", [128 * 2**20, 100_000])
def test_compaction_meets_target_file_size_and_preserves_totals(
    spark, medium_tables, target
):
    months = silver_compaction(spark, medium_tables, target).collect()
    assert all(
        1 <= month.files_after <= ceil(month.bytes_before / target) for month in months
    )
    assert max(month.files_before for month in months) > 10
    expected_sql = f"""WITH {sql_for("from_deliveries")}
        SELECT year, month, count(*), sum(order_quantity), round(sum(sales), 2),
            round(sum(profit), 2)
        FROM silver GROUP BY ALL"""
    totals = [month[:2] + month[5:] for month in months]
    assert_same_rows(totals, connect_duckdb(medium_tables).sql(expected_sql).fetchall())
