"""Maintain the latest state of each corrected order from out-of-order corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import cents_to_dollars
from tillhouse.operators.cleaning import validate_lines
from tillhouse.operators.joins import lookup
from tillhouse.operators.rollups import MEASURE_COLUMNS, as_facts, sums
from tillhouse.schema import CORRECTION_LINE_KEY, MONTH_KEY
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import PartitionedTable
from tillhouse.sources.workspace import cached, scratch_scope
from tillhouse.streaming.inbox import CORRECTIONS, replay
from tillhouse.streaming.running import first_arrivals, start

# Sort key for an order's versions: the latest has the greatest value.
_CURRENT_VERSION_COLUMNS = ("issued_at", "correction_id", "rows")


def _order_table(lake: Lake) -> PartitionedTable:
    """Return the table with one row per order, partitioned by the month of its latest version.

    ``batch`` is the ID of the last micro-batch applied to the row.
    """
    schema = """order_id string, corrections bigint, batch bigint, issued_at timestamp,
        correction_id bigint, rows bigint, lines bigint, quantity bigint, sales_cents double,
        profit_cents double, year int, month int"""
    return lake.gold("corrected_orders", partition_by=MONTH_KEY, schema=schema)


def corrected_orders(lake: Lake) -> DataFrame:
    """Return each order written by ``keep_corrected_orders`` with its latest version's totals."""
    dollar_columns = (
        cents_to_dollars(f"{name}_cents").alias(name) for name in ("sales", "profit")
    )
    is_cancelled = (col("lines") == 0).alias("cancelled")
    base_columns = ("order_id", "correction_id", "corrections", "lines", "quantity")
    return (
        _order_table(lake).read().select(*base_columns, *dollar_columns, is_cancelled)
    )


def keep_corrected_orders(
    corrections: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert one row per corrected order with the totals of its latest version's valid lines.

    Streaming state holds running totals for every version, and each micro-batch emits only the
    versions it updated. A version split across batches is therefore fully counted without rereading
    earlier batches. A late-arriving older version never overwrites a newer one, and batch retries
    are idempotent.
    """
    clean_measures = (f"if(is_clean, {name}, 0) AS {name}" for name in MEASURE_COLUMNS)
    # The row with a null issued_at represents the correction itself and is counted when first seen.
    is_first_seen = "issued_at IS NULL AND min(batch_time) = max(batch_time)"
    updates_df = (
        as_facts(validate_lines(corrections.where("order_id IS NOT NULL")))
        .selectExpr("order_id", "issued_at", *CORRECTION_LINE_KEY, *clean_measures)
        .transform(first_arrivals, CORRECTION_LINE_KEY, lake)
        .withColumn("issued_at", explode(array("issued_at", lit(None))))
        .withColumn("batch_time", current_timestamp())
        .groupBy("order_id", "issued_at", "correction_id")
        .agg(
            expr(f"bigint({is_first_seen}) AS corrections"),
            count("*").alias("rows"),
            *sums(),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _order_table(lake)
        table.recover()
        with scratch_scope(), cached(batch_df):
            updated_order_ids = batch_df.select("order_id").distinct()
            existing_df = lookup(table.read(), updated_order_ids, ["order_id"], "semi")
            table.upsert(_merged(existing_df, batch_df, batch_id), ["order_id"])

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return [start(writer, lake, "corrected_orders", every)]


def _merged(existing_df: DataFrame, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Merge a micro-batch into existing order rows, which may already include it on a retry."""
    applied_count = F.max(when(col("batch") == batch_id, col("corrections")))
    issue_date = utc_day("issued_at")
    return (
        batch_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            coalesce(applied_count, F.sum("corrections")).alias("corrections"),
            F.max(struct(*_CURRENT_VERSION_COLUMNS, *MEASURE_COLUMNS)).alias("newest"),
        )
        .select(
            "order_id",
            "corrections",
            lit(batch_id).cast("long").alias("batch"),
            "newest.*",
        )
        .withColumns({"year": year(issue_date), "month": month(issue_date)})
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections as a stream and return the latest state of each corrected order."""
    return corrected_orders(replay(spark, data_dir, CORRECTIONS, keep_corrected_orders))
