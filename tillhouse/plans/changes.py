"""Change data capture (CDC) between consecutive full snapshots of the dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    when,
)

from tillhouse.functions.digests import DIGESTS, row_digests
from tillhouse.functions.money import cents_to_dollars, sum_cents
from tillhouse.operators.cleaning import clean_lines, validate_lines
from tillhouse.operators.rollups import compare_with_previous_period
from tillhouse.schema import MONTH_KEY, SOURCE_COLUMNS
from tillhouse.sources.inputs import Snapshots, read_snapshots

# Losing more than this fraction of a month's lines suggests a broken export rather than returns.
LOSS_ALERT_THRESHOLD = 0.1


def _compare_versions(
    metrics_df: DataFrame, snapshots: Snapshots, key: Sequence[str], has_changed: Column
) -> DataFrame:
    """Return the keys whose metrics in a snapshot differ from the previous snapshot.

    For metrics named ``<amount>_cents``, both the old and new values are reported in dollars.
    """
    amounts = [
        name.removesuffix("_cents")
        for name in metrics_df.columns
        if name.endswith("_cents")
    ]
    dollar_cols = (
        f"{prefix}_{amount}" for amount in amounts for prefix in ("old", "new")
    )
    dates = lit(list(snapshots.dates)).cast("array<date>")
    version = array_position(dates, col("snapshot_date")).cast("int")
    versioned_df = metrics_df.withColumn("version", version).drop("snapshot_date")
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        compare_with_previous_period(versioned_df, "version", key)
        .where(col("version").between(2, len(snapshots.dates)) & has_changed)
        .select(
            element_at(dates, col("version")).alias("snapshot_date"),
            *key,
            change_type.alias("change"),
            "old_rows",
            "new_rows",
            *(cents_to_dollars(f"{name}_cents").alias(name) for name in dollar_cols),
        )
    )


def find_changed_orders(snapshots: Snapshots) -> DataFrame:
    """Return the orders added, removed or changed in each snapshot since the previous one.

    Each order is fingerprinted by its row count and 128 bits of summed row hashes. The fingerprint
    ignores row order but detects duplicates, and it is aggregated map-side: the raw text is never
    shuffled, and a very large order costs no more to shuffle than a small one.
    """
    digests = row_digests(SOURCE_COLUMNS)
    fingerprints_df = (
        validate_lines(
            snapshots.lines.where("order_id IS NOT NULL").withColumns(digests)
        )
        .groupBy("snapshot_date", "order_id")
        .agg(
            count("*").alias("rows"),
            sum_cents("sales", where="is_clean").alias("sales_cents"),
            *(F.sum(col(name).cast("decimal(20, 0)")).alias(name) for name in DIGESTS),
        )
    )
    has_changed = " OR ".join(
        f"old_{name} != new_{name}" for name in ("rows", *DIGESTS)
    )
    return _compare_versions(
        fingerprints_df, snapshots, ["order_id"], expr(has_changed)
    )


def find_restated_months(
    snapshots: Snapshots, loss_threshold: float = LOSS_ALERT_THRESHOLD
) -> DataFrame:
    """Return the months whose clean row count, sales or profit each snapshot would change.

    A full refresh silently overwrites history, so run this before publishing. ``alert`` flags the
    months that would lose more than the ``loss_threshold`` fraction of their rows.
    """
    amounts = ("sales", "profit")
    monthly_df = (
        clean_lines(snapshots.lines)
        .groupBy("snapshot_date", *MONTH_KEY)
        .agg(
            count("*").alias("rows"),
            *(sum_cents(a).alias(f"{a}_cents") for a in amounts),
        )
    )
    has_changed = expr("old_rows != new_rows")
    for amount in amounts:
        has_changed |= cents_to_dollars(f"old_{amount}_cents") != cents_to_dollars(
            f"new_{amount}_cents"
        )
    rows_lost = col("old_rows") - col("new_rows")
    restated_df = _compare_versions(monthly_df, snapshots, MONTH_KEY, has_changed)
    return restated_df.withColumn("alert", rows_lost > col("old_rows") * loss_threshold)


def snapshot_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between consecutive daily snapshots."""
    return find_changed_orders(read_snapshots(spark, data_dir))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published months that each daily snapshot restates, flagging large row losses."""
    return find_restated_months(read_snapshots(spark, data_dir))
