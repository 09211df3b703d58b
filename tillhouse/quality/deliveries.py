"""Arrival lag and distribution drift metrics for incoming order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, datediff, lit, struct, trunc

from tillhouse.functions.dates import utc_day
from tillhouse.operators.cleaning import clean_lines
from tillhouse.schema import DELIVERY_LINE_KEY
from tillhouse.sources.inputs import read_clean, read_input
from tillhouse.sources.workspace import materialize

ARRIVAL_LAG_DAYS = (0, 1, 3, 7, 14, 30, 90, 365)

# Features checked for drift, as SQL expressions. Sales are bucketed by order of magnitude.
DRIFT_FEATURES = {
    "customer_segment": "customer_segment",
    "product_category": "product_category",
    "region": "region",
    "state": "state",
    "order_quantity": "order_quantity",
    "discount_percent": "int(rint(discount * 100))",
    "sales_digits": "length(try_cast(sales AS bigint))",
}


def compute_arrival_lag_distribution(
    deliveries: DataFrame, waiting_days: Sequence[int] = ARRIVAL_LAG_DAYS
) -> DataFrame:
    """Count clean lines received within each ``waiting_days`` threshold, per month of receipt.

    Lag is measured from the order date. The result shows how long to wait for late-arriving data
    before treating a day's sales as final.
    """
    received_date = utc_day("received_at")
    lag = datediff(received_date, "order_date")

    def count_within(days: int) -> Column:
        return struct(
            lit(days).alias("within_days"), count_if(lag <= days).alias("lines")
        )

    return (
        clean_lines(deliveries)
        .dropDuplicates(list(DELIVERY_LINE_KEY))
        .groupBy(trunc(received_date, "month").alias("received_month"))
        .agg(
            array(*map(count_within, waiting_days)).alias("waits"),
            count("*").alias("all_lines"),
        )
        .selectExpr("received_month", "all_lines", "inline(waits)")
        .selectExpr(
            "received_month", "within_days", "lines", "lines / all_lines AS share"
        )
    )


def compute_drift(
    history: DataFrame, recent: DataFrame, features: Mapping[str, str] = DRIFT_FEATURES
) -> DataFrame:
    """Measure each feature's distribution drift between historical and recent clean lines.

    ``distance`` is the total variation distance, from 0 to 1: the share of recent lines that would
    have to change for the distributions to match. ``top_value`` is the value whose share changed
    most, and ``top_shift`` is that change. Returns no rows if either input is empty.
    """
    feature_exprs = [f"string({expr}) AS {name}" for name, expr in features.items()]
    lines = history.selectExpr(*feature_exprs, "false AS is_recent").union(
        recent.selectExpr(*feature_exprs, "true")
    )
    counts = materialize(
        lines.unpivot("is_recent", list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(
            F.expr("count_if(NOT is_recent) AS before"),
            F.expr("count_if(is_recent) AS now"),
        )
    )
    totals = counts.groupBy("trait").agg(
        F.expr("sum(before) AS all_before"), F.expr("sum(now) AS all_now")
    )
    return (
        counts.join(totals.where("all_before > 0 AND all_now > 0"), "trait")
        .withColumn("shift", F.expr("now / all_now - before / all_before"))
        .groupBy("trait")
        .agg(
            F.expr("sum(abs(shift)) / 2 AS distance"),
            F.expr("min(struct(-abs(shift), value, shift)) AS top"),
        )
        .selectExpr(
            "trait", "distance", "top.value AS top_value", "top.shift AS top_shift"
        )
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of delivery lines received within a day, week or month of the order."""
    return compute_arrival_lag_distribution(
        read_input(spark, data_dir, "delivery_lines")
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between deliveries and history, which per-value validation cannot detect."""
    delivered = clean_lines(read_input(spark, data_dir, "delivery_lines"))
    return compute_drift(
        read_clean(spark, data_dir), delivered.dropDuplicates(list(DELIVERY_LINE_KEY))
    )
