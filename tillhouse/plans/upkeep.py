"""Incremental refresh and compaction of the lake as deliveries and corrections arrive.

Gold is rolled up from stored monthly aggregates. Each monthly partition is marked with the
signature of its source silver files, and each gold table with a signature of all of silver. Only
changed months are reread, regardless of which job changed them, and a run interrupted at any
point is completed by the next one.
"""

import hashlib
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit, unix_date, when, xxhash64

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import cents_to_dollars
from tillhouse.operators.cleaning import STANDARD_POLICY, CleaningPolicy, clean_lines
from tillhouse.operators.partitioning import repartition_by_group
from tillhouse.operators.rollups import (
    MEASURE_COLUMNS,
    as_facts,
    sums,
    aggregate_measures,
)
from tillhouse.plans import gold
from tillhouse.plans.dashboard import dashboard_table, publish_dashboard
from tillhouse.plans.feeds import REPORT_YEARS
from tillhouse.plans.incremental import (
    FIRST_LOAD_AT,
    append_deliveries,
    apply_corrections,
)
from tillhouse.plans.silver import build_silver
from tillhouse.schema import DELIVERY_LINE_KEY, MONTH_KEY
from tillhouse.sources.inputs import read_bronze, read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import TARGET_FILE_BYTES, PartitionedTable
from tillhouse.sources.workspace import materialize, scratch_scope

# Days with more delivery lines than this are split across multiple write tasks.
LINES_PER_TASK = 2_000_000

_GRAINS = tuple(tuple(dict.fromkeys(MONTH_KEY + grain)) for grain in gold.SHARED_GRAINS)


def update_lake(
    lake: Lake,
    deliveries: DataFrame | None = None,
    corrections: DataFrame | None = None,
    *,
    load_run: int = 0,
    policy: CleaningPolicy = STANDARD_POLICY,
    years: Iterable[int] = REPORT_YEARS,
) -> list[str]:
    """Apply new corrections and deliveries to silver, then refresh gold and the dashboard.

    Silver must be partitioned by month. If nothing is new, no table files are rewritten. Returns
    the folders of the silver partitions that were reprocessed.
    """
    silver = lake.silver(partition_by=MONTH_KEY)
    silver.recover()
    if corrections is not None:
        apply_corrections(corrections, silver, policy)
    if deliveries is not None:
        append_deliveries(deliveries, silver, load_run, policy)

    signatures = dict(silver.file_statistics().select("folder", "signature").collect())
    version = hashlib.sha256(repr(sorted(signatures.items())).encode()).hexdigest()
    month_totals = lake.state("month_totals", partition_by=MONTH_KEY)
    month_orders = lake.state("month_orders", partition_by=MONTH_KEY)
    summaries = (
        (month_totals, _aggregate_monthly_totals),
        (month_orders, _get_distinct_orders),
    )
    updates = (
        partial(_refresh_changed_months, silver, signatures, *summary)
        for summary in summaries
    )
    changed_partitions = sorted(set().union(*run_concurrently(lake.spark, updates)))
    if stale_tables := [
        t for t in gold.GOLD_TABLES if not lake.gold(t.name).holds(version)
    ]:
        _update_gold(
            stale_tables, month_totals.read(), month_orders.read(), lake, version
        )

    years = tuple(years)
    dashboard_version = hashlib.sha256(repr((version, years)).encode()).hexdigest()
    if not dashboard_table(lake).holds(dashboard_version):
        publish_dashboard(lake, years)
        dashboard_table(lake).stamp(dashboard_version)
    return changed_partitions


def _aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    return gold.aggregate_by_grains(as_facts(lines), _GRAINS)


def _get_distinct_orders(lines: DataFrame) -> DataFrame:
    # Distinct counts are not additive across months, so keep each month's customers and orders.
    # These far outnumber the aggregate rows, so they are stored in a separate, narrow table.
    return lines.select(*MONTH_KEY, "customer_name", "order_id").distinct()


def _refresh_changed_months(
    silver: PartitionedTable,
    signatures: dict[str, str],
    summary: PartitionedTable,
    summarise: Callable[[DataFrame], DataFrame],
) -> list[str]:
    summary.recover()
    existing = summary.file_statistics().select("folder").collect()
    expected = {folder: "gone" for (folder,) in existing} | signatures
    changed = sorted(
        f for f, marker in expected.items() if not summary.partition(f).holds(marker)
    )
    if changed or not existing:
        # If a failure leaves a partition without its marker, the next run rebuilds it from silver.
        summary_df = summarise(silver.read_partitions(changed))
        summary.replace_partitions(summary_df, changed, staged=False)
    for folder in changed:
        summary.partition(folder).stamp(expected[folder])
    return changed


@scratch_scope()
def _update_gold(
    tables: list[gold.GoldTable],
    monthly: DataFrame,
    orders: DataFrame,
    lake: Lake,
    version: str,
) -> None:
    # Aggregate locations and products across months once for all tables. The first grain is small
    # and keeps its month key, so only monthly location or product tables need ``monthly``.
    month_exprs = {name: when(col("grain") == 0, col(name)) for name in MONTH_KEY}
    group_keys = [name for name in monthly.columns if name not in MEASURE_COLUMNS]
    aggregated = monthly.withColumns(month_exprs).groupBy(*group_keys).agg(*sums())
    shared_totals = materialize(aggregated, partition_by=["grain"])

    def write_table(table: gold.GoldTable) -> None:
        needs_monthly = set(table.keys) & set(MONTH_KEY) and set(table.keys) - set(
            _GRAINS[0]
        )
        _write_gold_table(
            table, monthly if needs_monthly else shared_totals, orders, lake, version
        )

    run_concurrently(lake.spark, (partial(write_table, table) for table in tables))


def _write_gold_table(
    table: gold.GoldTable,
    grain_totals: DataFrame,
    orders: DataFrame,
    lake: Lake,
    version: str,
) -> None:
    facts = gold.filter_to_grain(grain_totals, _GRAINS, table.keys)
    if not table.is_additive:
        facts = facts.select(*MEASURE_COLUMNS).unionByName(
            orders, allowMissingColumns=True
        )
    table.store(table.roll_up(facts), lake, version)


def append_by_receipt_date(deliveries: DataFrame, silver: PartitionedTable) -> None:
    """Clean, deduplicate and append delivery lines, with a single receipt date per file."""
    day = unix_date(utc_day("received_at"))
    task_counts = deliveries.groupBy(day).agg(ceil(count("*") / LINES_PER_TASK))
    lines = clean_lines(deliveries).dropDuplicates(list(DELIVERY_LINE_KEY))
    repartitioned = repartition_by_group(
        lines, day, dict(task_counts.collect()), xxhash64(*DELIVERY_LINE_KEY)
    )
    silver.append_as_dealt(repartitioned.drop(*DELIVERY_LINE_KEY, "received_at"))


def medallion_incremental_run(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load the history, then deliveries and corrections in two runs; return gold after each."""
    deliveries = read_input(spark, data_dir, "delivery_lines")
    corrections = read_input(spark, data_dir, "correction_lines")
    first_batch = (
        deliveries.where(col("received_at") < lit(first_load_at)),
        corrections.where(col("issued_at") < lit(first_load_at)),
    )
    lake = Lake.create(spark, "medallion_incremental_run")
    build_silver(read_bronze(spark, data_dir), lake.silver(partition_by=MONTH_KEY))
    history = lake.state("gold_history")
    for run_no, batch in enumerate([(), first_batch, (deliveries, corrections)]):
        update_lake(lake, *batch, load_run=run_no)
        history.append(
            gold.read_gold_long_form(lake).select(lit(run_no).alias("run_no"), "*")
        )
    return history.read()


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files from daily appends and report file counts and totals per month."""
    silver = Lake.create(spark, "silver_compaction").silver(partition_by=MONTH_KEY)
    append_by_receipt_date(read_input(spark, data_dir, "delivery_lines"), silver)
    stats_before = materialize(
        silver.file_statistics().selectExpr(
            *MONTH_KEY, "files files_before", "bytes bytes_before"
        )
    )
    silver.compact(target_bytes)
    stats_after = silver.file_statistics().selectExpr(
        *MONTH_KEY, "files AS files_after"
    )
    amounts = (
        cents_to_dollars(f"{name}_cents").alias(name) for name in ("sales", "profit")
    )
    totals = aggregate_measures(silver.read(), *MONTH_KEY).select(
        *MONTH_KEY, "lines", "quantity", *amounts
    )
    return stats_before.join(stats_after, list(MONTH_KEY)).join(totals, list(MONTH_KEY))
