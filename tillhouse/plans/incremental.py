"""Incremental table updates: appends, corrections, merges and backfills.

Every job derives its progress from stored data and is idempotent.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import cents_to_dollars, sum_dollars
from tillhouse.operators.cleaning import STANDARD_POLICY, CleaningPolicy, clean_lines
from tillhouse.operators.joins import lookup
from tillhouse.operators.rollups import MEASURE_COLUMNS, sums, aggregate_measures
from tillhouse.plans.amendments import VERSION_KEY, Amendments, get_latest_versions
from tillhouse.plans.silver import build_silver
from tillhouse.schema import CORRECTION_LINE_KEY, DELIVERY_LINE_KEY, MONTH_KEY
from tillhouse.sources.inputs import read_clean, read_input, read_snapshots
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import PartitionedTable, Table
from tillhouse.sources.workspace import materialize, scratch_scope

FIRST_LOAD_AT = datetime(2026, 2, 15, tzinfo=timezone.utc)
BACKFILL_MONTHS = (date(2025, 10, 1), date(2025, 12, 1))

_PRODUCT_MONTH_KEY = (*MONTH_KEY, "product_name")


@scratch_scope()
def append_deliveries(
    deliveries: DataFrame,
    silver: Table,
    load_run: int,
    policy: CleaningPolicy = STANDARD_POLICY,
) -> None:
    """Append new clean delivery lines, tagged with ``load_run``, skipping corrected orders."""
    amendments = Amendments(silver)
    lines_df = amendments.without_corrected_orders(clean_lines(deliveries, policy))
    tagged_df = amendments.anonymised(lines_df).withColumn("load_run", lit(load_run))
    silver.append_new(tagged_df, DELIVERY_LINE_KEY)


@scratch_scope()
def apply_corrections(
    corrections: DataFrame,
    silver: PartitionedTable,
    policy: CleaningPolicy = STANDARD_POLICY,
) -> None:
    """Upsert the clean lines of each corrected order's latest version into silver.

    A version with no clean lines deletes its order. The journal keeps every applied correction
    line, so out-of-order versions and versions split across batches are handled safely. Only
    orders whose latest version has new lines are merged, and only their month partitions are
    rewritten. The journal is written last, so the next run retries an interrupted merge.
    """
    amendments = Amendments(silver)
    journal = amendments.journal
    silver.recover()
    new_df = materialize(
        journal.unseen(corrections.where("order_id IS NOT NULL"), CORRECTION_LINE_KEY)
    )
    versions_df = new_df.withColumn("is_new", lit(True))
    if journal.exists():
        if new_df.isEmpty():
            return
        history_df = lookup(
            journal.read(), new_df.select("order_id").distinct(), ["order_id"], "semi"
        )
        versions_df = versions_df.unionByName(
            materialize(history_df), allowMissingColumns=True
        )
    latest_keys_df = materialize(
        get_latest_versions(versions_df, "is_new").where("is_new").select(*VERSION_KEY)
    )
    lines_df = amendments.anonymised(
        clean_lines(lookup(versions_df, latest_keys_df, VERSION_KEY, "semi"), policy)
    )
    silver.upsert(
        lines_df.to(silver.read().schema), ["order_id"], replaced_keys=latest_keys_df
    )
    journal.append(new_df)


@scratch_scope()
def backfill_months(
    bronze: DataFrame,
    silver: PartitionedTable,
    first: date,
    last: date,
    policy: CleaningPolicy = STANDARD_POLICY,
) -> None:
    """Overwrite the months from ``first`` to ``last``, inclusive, with clean lines from bronze.

    Existing corrections and anonymisations in those months are preserved.
    """
    in_range = month_start().between(lit(first.replace(day=1)), lit(last))
    lines_df = Amendments(silver).applied_to(clean_lines(bronze, policy), policy)
    silver.replace_where(in_range, lines_df)


class ProductMonthTotals:
    """Stored totals per month and product, updated incrementally from deliveries.

    A merge first journals unseen lines under its run number, then adds them to the totals. Each
    total records the last run that updated it, which makes the second step idempotent: the next
    merge completes an interrupted one without double-counting any line.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._totals = lake.gold("product_months", partition_by=MONTH_KEY)
        self._journal = lake.state("merged_lines")

    def start_from(self, silver: DataFrame) -> None:
        """Initialise the totals from historical data, as run 0."""
        if self._journal.exists():
            raise FileExistsError(
                f"Deliveries have been merged already: {self._journal.path}"
            )
        run_cols = {"first_run": lit(0), "last_run": lit(0)}
        self._totals.overwrite(
            aggregate_measures(silver, *_PRODUCT_MONTH_KEY).withColumns(run_cols)
        )

    @scratch_scope()
    def merge(self, deliveries: DataFrame) -> None:
        """Add clean delivery lines to the totals, skipping lines that were already merged."""
        run = 1
        while self._lines_of(run).holds("journaled"):
            if not self._lines_of(run).holds("added"):
                self._add(self._lines_of(run), run)
            run += 1
        incoming_df = clean_lines(deliveries).select(
            *DELIVERY_LINE_KEY, *_PRODUCT_MONTH_KEY, "order_quantity", "sales", "profit"
        )
        run_journal = self._lines_of(run)
        if run_journal.exists():
            run_journal.overwrite(incoming_df.limit(0))
        run_journal.append(self._journal.unseen(incoming_df, DELIVERY_LINE_KEY)).stamp(
            "journaled"
        )
        self._add(run_journal, run)

    def read(self) -> DataFrame:
        """Return the totals, with a ``status`` of inserted, updated or unchanged by deliveries."""
        status = (
            when(col("first_run") > 0, "inserted")
            .when(col("last_run") > 0, "updated")
            .otherwise("unchanged")
        )
        return self._totals.read().select(
            *_PRODUCT_MONTH_KEY,
            "quantity",
            cents_to_dollars("sales_cents").alias("sales"),
            cents_to_dollars("profit_cents").alias("profit"),
            status.alias("status"),
        )

    def _lines_of(self, run: int) -> Table:
        return Table(self._lake.spark, f"{self._journal.path}/run={run}")

    def _add(self, run_journal: Table, run: int) -> None:
        self._totals.recover()
        increments_df = aggregate_measures(run_journal.read(), *_PRODUCT_MONTH_KEY)
        existing_df = self._totals.read_partitions(
            self._totals.partitions_of(run_journal.read())
        )
        pending_df = increments_df.join(
            existing_df.where(f"last_run >= {run}"), list(_PRODUCT_MONTH_KEY), "anti"
        )
        merged_df = (
            pending_df.withColumns({"first_run": lit(run), "last_run": lit(run)})
            .unionByName(existing_df)
            .groupBy(*_PRODUCT_MONTH_KEY)
            .agg(
                *sums(MEASURE_COLUMNS),
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
            )
        )
        self._totals.replace_partitions(merged_df)
        run_journal.stamp("added")


def silver_incremental_append(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load the deliveries in three scheduled runs (the last is a rerun) and return silver."""
    deliveries = read_input(spark, data_dir, "delivery_lines")
    silver = Lake.create(spark, "silver_incremental_append").silver()
    first_batch_df = deliveries.where(col("received_at") < lit(first_load_at))
    for load_run, batch_df in enumerate(
        [first_batch_df, deliveries, deliveries], start=1
    ):
        append_deliveries(batch_df, silver, load_run)
    return silver.read().select(
        *DELIVERY_LINE_KEY,
        "order_id",
        "order_date",
        "customer_name",
        "product_name",
        "order_quantity",
        "sales",
        "profit",
        "load_run",
    )


def silver_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, upsert the corrected orders and return the updated table."""
    silver = Lake.create(spark, "silver_order_upsert").silver(partition_by=MONTH_KEY)
    null_correction_id = lit(None).cast("bigint")
    silver.overwrite(
        read_clean(spark, data_dir).withColumn("correction_id", null_correction_id)
    )
    apply_corrections(read_input(spark, data_dir, "correction_lines"), silver)
    return silver.read()


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical monthly product totals, merge in the deliveries and return the result."""
    product_months = ProductMonthTotals(Lake.create(spark, "gold_incremental_merge"))
    product_months.start_from(read_clean(spark, data_dir))
    product_months.merge(read_input(spark, data_dir, "delivery_lines"))
    return product_months.read()


def silver_month_backfill(
    spark: SparkSession, data_dir: str, months: tuple[date, date] = BACKFILL_MONTHS
) -> DataFrame:
    """Load the oldest snapshot, backfill ``months`` from the latest and return monthly totals."""
    snapshots = read_snapshots(spark, data_dir)
    silver = Lake.create(spark, "silver_month_backfill").silver(partition_by=MONTH_KEY)
    build_silver(snapshots.on(snapshots.oldest), silver)
    backfill_months(snapshots.on(snapshots.newest), silver, *months)
    return (
        silver.read()
        .groupBy(*MONTH_KEY, "snapshot_date")
        .agg(
            count("*").alias("lines"),
            sum_dollars("sales").alias("sales"),
            sum_dollars("profit").alias("profit"),
        )
    )
