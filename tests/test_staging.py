"""Test that a staged write can fail at any point without data loss and the next one recovers."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.building import collect_column, list_data_files, make_line, silver
from tillhouse.schema import MONTH_KEY
from tillhouse.sources import files, staging
from tillhouse.sources.lake import Lake
from tillhouse.sources.staging import StagedWrite


def lines(spark, **order_months):
    return silver(
        spark,
        [
            make_line(order_id=key, order_date=f"2024-{n}")
            for key, n in order_months.items()
        ],
    )


def orders(spark, lake):
    return "".join(
        sorted(collect_column(Lake(spark, lake.base).silver().read(), "order_id"))
    )


def read_stored_order_ids(table):
    return "".join(sorted(pq.read_table(table.path)["Order ID"].to_pylist()))


@pytest.fixture
def crash_in_the_swap(monkeypatch):
    """Fail a write after some old files are deleted and before any new files are moved in."""

    def fail_during_swap(staged, spark, arrange=None):
        target_path = (
            f"{staged.table}/{staged.filled[0]}" if staged.filled else staged.table
        )
        empty_df = staged.rows(spark).drop(*staged.partition_by).limit(0)
        empty_df.write.mode("overwrite").parquet(target_path)
        raise ConnectionError("made-up loss of the cluster")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(StagedWrite, "finish", fail_during_swap)
            yield

    return inject_failure


@pytest.mark.parametrize("partition_by", [(), MONTH_KEY])
def test_task_failure_preserves_existing_files(spark, lake, partition_by):
    table = lake.silver(partition_by=partition_by).overwrite(lines(spark, a=1, b=2))
    files_before = list_data_files(table)
    failing_expr = expr("if(order_id = 'd', raise_error('made-up failure'), notes)")
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(lines(spark, c=1, d=2).withColumn("notes", failing_expr))
    assert list_data_files(table) == files_before and orders(spark, lake) == "ab"


def test_interrupted_overwrite_is_fully_readable_and_recovered_by_next_write(
    spark, lake, crash_in_the_swap
):
    table = lake.silver().overwrite(lines(spark, a=1))
    table.stamp("monday")
    with crash_in_the_swap():
        table.overwrite(lines(spark, b=1, c=2))
    assert orders(spark, lake) == "bc" and not table.holds("monday")
    combined_df = Lake(spark, lake.base).read_together("silver", ["ventas_limpias"])
    assert collect_column(combined_df, "table_name") == ["ventas_limpias"] * 2
    Lake(spark, lake.base).silver().append(lines(spark, d=3))
    assert read_stored_order_ids(table) == "bcd"


def test_interrupted_upsert_preserves_unchanged_rows(spark, lake, crash_in_the_swap):
    table = lake.silver(partition_by=MONTH_KEY).overwrite(
        lines(spark, a=1, b=1, c=2, d=3)
    )
    upsert_args = (lines(spark, b=1, e=4), ["order_id"], lines(spark, b=1, c=1, e=1))
    with crash_in_the_swap():
        table.upsert(*upsert_args)
    assert orders(spark, lake) == "abde"
    Lake(spark, lake.base).silver(partition_by=MONTH_KEY).upsert(*upsert_args)
    assert read_stored_order_ids(table) == "abde"


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_large_file_move_recovers_without_loss_or_duplicates(
    spark, lake, monkeypatch, moves
):
    table = lake.silver(partition_by=MONTH_KEY).overwrite(
        lines(spark, a=1, b=1, c=2, d=2, e=3)
    )
    original_rename, moved_paths = files.rename, []

    def fail_after_n_moves(spark, path, new_path):
        if not path.endswith("_RECORD"):
            if len(moved_paths) == moves:
                raise ConnectionError("made-up loss of the cluster")
            moved_paths.append(Path(new_path))
        original_rename(spark, path, new_path)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(staging, "MIN_MOVED_BYTES", 0)
        patched.setattr(files, "rename", fail_after_n_moves)
        table.upsert(
            lines(spark, b=1, f=2), ["order_id"], lines(spark, b=1, d=1, e=1, f=1)
        )
    assert orders(spark, lake) == "abcf"
    Lake(spark, lake.base).silver().recover()
    assert read_stored_order_ids(table) == "abcf" and set(
        moved_paths
    ) <= list_data_files(table)


def test_rerun_completes_interrupted_compaction(spark, lake, crash_in_the_swap):
    table = lake.silver(partition_by=MONTH_KEY)
    for _ in range(3):
        table.append(lines(spark, a=1, b=2))
    with crash_in_the_swap():
        table.compact()
    Lake(spark, lake.base).silver(partition_by=MONTH_KEY).compact()
    assert read_stored_order_ids(table) == "aaabbb" and len(list_data_files(table)) == 2


def test_overwrite_from_same_table_leaves_no_staging_files(spark, lake):
    table = lake.silver().overwrite(lines(spark, a=1, b=2))
    table.overwrite(table.read().where("month = 2"))
    assert read_stored_order_ids(table) == "b"
    assert set(Path(lake.base).rglob("part-*")) == list_data_files(table)
