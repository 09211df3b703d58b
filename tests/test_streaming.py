"""Test that streaming results are unaffected by batching, input order, duplicates and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_delivery_line, make_raw_df, utc
from tests.comparing import assert_matches_sql, assert_same_rows
from tillhouse.cli import main
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import LayoutError, Table
from tillhouse.specs import sql_for
from tillhouse.streaming import corrections, ingest, totals
from tillhouse.streaming.inbox import CORRECTIONS, DELIVERIES, replay
from tillhouse.streaming.running import await_streams

STREAMS = {
    "stream_silver_ingest": (
        DELIVERIES,
        ingest.ingest_silver,
        lambda lake: lake.silver().read(),
    ),
    "stream_reject_monitor": (
        DELIVERIES,
        ingest.monitor_rejects,
        lambda lake: lake.gold(ingest.REJECT_PERIODS).read(),
    ),
    "stream_daily_sales": (
        DELIVERIES,
        totals.keep_daily_sales,
        lambda lake: lake.gold(totals.DAILY_SALES).read(),
    ),
    "stream_monthly_top5": (
        DELIVERIES,
        totals.keep_best_sellers,
        lambda lake: lake.gold(totals.LIVE_BEST_SELLERS).read(),
    ),
    "stream_kpis": (
        DELIVERIES,
        totals.keep_kpis,
        lambda lake: lake.gold(totals.LIVE_KPIS).read(),
    ),
    "stream_order_upsert": (
        CORRECTIONS,
        corrections.keep_corrected_orders,
        corrections.corrected_orders,
    ),
}


def delete_checkpoint_commit(lake, batch_id):
    """Simulate a stream failing after a batch is written but before it is committed."""
    commits = list(Path(lake.checkpoint_folder("")).glob(f"*/commits/*{batch_id}*"))
    assert commits
    for path in commits:
        path.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_overlapping_and_replayed_batches(
    spark, lake, awkward_tables, name
):
    inbox, job, read_result = STREAMS[name]
    rows = pq.read_table(f"{awkward_tables}/{inbox.name}.parquet")
    quarter = len(rows) // 4
    batches = [rows[2 * quarter :], rows[quarter : 3 * quarter], rows[: quarter + 9]]
    for batch_id, batch in enumerate(batches):
        lake = Lake(spark, lake.base)
        inbox.receive(lake, spark.createDataFrame(batch))
        await_streams(job(inbox.read(lake), lake))
        if batch_id == 1:
            delete_checkpoint_commit(lake, batch_id)
    assert_matches_sql(read_result(lake), awkward_tables, sql_for(name))


def test_product_reenters_ranking_with_full_total_after_publish_failure(
    spark, lake, monkeypatch
):
    def process_delivery(delivery_id, **quantities):
        rows = [
            make_delivery_line(
                delivery_id, line_no, product_name=name, order_quantity=str(quantity)
            )
            for line_no, (name, quantity) in enumerate(quantities.items())
        ]
        DELIVERIES.receive(lake, make_raw_df(spark, rows))
        await_streams(totals.keep_best_sellers(DELIVERIES.read(lake), lake))

    original_overwrite = Table.overwrite

    def fail_during_overwrite(table, df):
        original_overwrite(table, df.limit(0))
        raise ConnectionError("made-up loss of the cluster")

    process_delivery(1, A=9, B=8, C=7, D=6, E=5)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up loss"
    ):
        patched.setattr(Table, "overwrite", fail_during_overwrite)
        process_delivery(2, F=7)
    process_delivery(3, E=5)
    ranking = lake.gold(totals.LIVE_BEST_SELLERS).read().drop("year", "month").collect()
    assert_same_rows(
        ranking, [("E", 10, 1), ("A", 9, 2), ("B", 8, 3), ("C", 7, 4), ("F", 7, 5)]
    )


def test_late_data_cutoff_is_end_of_seventh_utc_day_after_order_date(
    spark, lake, setting
):
    on_time = make_delivery_line(1, 1, utc(2024, 3, 12, 23, 59))
    late = make_delivery_line(2, 1, utc(2024, 3, 13))
    DELIVERIES.receive(lake, make_raw_df(spark, [on_time, late, late]))
    with setting("spark.sql.session.timeZone", "Asia/Tokyo"):
        main(["stream", "daily-sales", lake.base])
    (day,) = lake.gold(totals.DAILY_SALES).read().collect()
    assert (day.lines, day.late_lines) == (1, 1)
    assert_same_rows(
        lake.silver(totals.LATE_LINES).read().select("delivery_id").collect(), [(2,)]
    )


def test_running_stream_publishes_each_batch_and_preserves_session_conf(spark, lake):
    original_conf = spark.conf.getAll
    DELIVERIES.receive(lake, make_raw_df(spark, [make_delivery_line(1, 1)]))
    (query,) = totals.keep_kpis(DELIVERIES.read(lake), lake, every="100 milliseconds")
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert lake.gold(totals.LIVE_KPIS).read().first() == (20.0, 5.0, 2, 1, 1, 20.0)
        DELIVERIES.receive(
            lake,
            make_raw_df(spark, [make_delivery_line(2, 1, order_id="2", sales="10")]),
        )
        query.processAllAvailable()
        assert lake.gold(totals.LIVE_KPIS).read().first() == (30.0, 10.0, 4, 1, 2, 15.0)
    finally:
        query.stop()


def test_daily_sales_uses_one_state_store_with_requested_partitions(spark, lake):
    DELIVERIES.receive(lake, make_raw_df(spark, [make_delivery_line(1, 1)]))
    main(["stream", "daily-sales", lake.base, "--state-partitions", "5"])
    partition_dirs = Path(lake.checkpoint_folder("")).glob("*/state/*/[0-9]*")
    assert sorted(path.name for path in partition_dirs) == list("01234")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("name", STREAMS)
def test_replay_with_hot_keys_mitigates_skew_without_changing_result(
    spark, awkward_tables, monkeypatch, name
):
    inbox, job, read_result = STREAMS[name]
    monkeypatch.setattr("tillhouse.streaming.inbox.COPIES_PER_TASK", 1)
    lake = replay(spark, awkward_tables, inbox, job)
    assert lake.spread_copies
    assert_matches_sql(read_result(lake), awkward_tables, sql_for(name))


def test_hot_key_is_deduplicated_per_input_partition_first(spark, lake):
    salted_lake = Lake(spark, lake.base, state_partitions=4, spread_copies=True)
    DELIVERIES.receive(
        lake, make_raw_df(spark, [make_delivery_line(1, 1)] * 900).repartition(3)
    )
    (query,) = ingest.ingest_silver(DELIVERIES.read(lake), salted_lake)
    await_streams([query])
    state_operators = query.lastProgress.stateOperators
    assert [op.customMetrics["numDroppedDuplicateRows"] for op in state_operators] == [
        2,
        897,
    ]

    DELIVERIES.receive(
        lake, make_raw_df(spark, [make_delivery_line(1, 1), make_delivery_line(1, 2)])
    )
    with pytest.raises(LayoutError, match="began with spread_copies=True"):
        ingest.ingest_silver(DELIVERIES.read(lake), lake)
    main(["stream", "silver", lake.base, "--spread-copies"])
    assert lake.silver().read().count() == 2
