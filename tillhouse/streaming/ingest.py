"""Streaming ingestion of order lines into the silver table, with reject rate monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import RULES, clean_lines, validate_lines
from tillhouse.schema import DELIVERY_LINE_KEY
from tillhouse.sources.lake import Lake
from tillhouse.streaming.inbox import DELIVERIES, replay
from tillhouse.streaming.running import (
    make_append_writer,
    first_arrivals,
    freshest,
    make_publish_writer,
    start,
)

ALERT_RATE = 0.25
REJECT_PERIODS = "reject_periods"


def clean_and_deduplicate(
    deliveries: DataFrame, lake: Lake, *columns: str
) -> DataFrame:
    """Clean a delivery stream and deduplicate it on the delivery line key.

    If ``columns`` are given, only those and the key are selected. Cleaning and projection run
    first, so only the required columns of valid lines are shuffled.
    """
    lines = clean_lines(deliveries)
    projected_lines = lines.select(*DELIVERY_LINE_KEY, *columns) if columns else lines
    return first_arrivals(projected_lines, DELIVERY_LINE_KEY, lake)


def ingest_silver(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Append each valid line to silver exactly once, even with late or duplicate deliveries."""
    lines = clean_and_deduplicate(deliveries.drop("received_at"), lake)
    return [start(make_append_writer(lines, lake.silver()), lake, "silver", every)]


def monitor_rejects(
    deliveries: DataFrame,
    lake: Lake,
    every: str | None = None,
    alert_rate: float = ALERT_RATE,
) -> list[StreamingQuery]:
    """Track the reject rate and the rule with the most rejections per sliding window.

    Windows span 24 hours of ``received_at`` and slide every 6 hours, aligned to UTC. ``alert``
    flags windows whose reject rate exceeds ``alert_rate``.
    """
    rejects_per_rule = array(
        *(count_if(col("rule_no") == rule_no) for rule_no in range(1, len(RULES) + 1))
    )
    top_rule_no = array_position("per_rule", array_max("per_rule")).cast("int")
    top_rule = element_at(lit([rule.name for rule in RULES]), top_rule_no)
    reject_rate = col("rejected") / col("lines")
    window_metrics = (
        validate_lines(deliveries)
        .select(*DELIVERY_LINE_KEY, "received_at", "rule_no")
        .transform(first_arrivals, DELIVERY_LINE_KEY, lake)
        .groupBy(window("received_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("lines"),
            count("rule_no").alias("rejected"),
            rejects_per_rule.alias("per_rule"),
        )
        .select(
            unix_seconds("window.start").alias("period_start"),
            "lines",
            "rejected",
            reject_rate.alias("reject_rate"),
            when(col("rejected") > 0, top_rule).alias("top_rule"),
            (reject_rate > alert_rate).alias("alert"),
        )
    )
    writer = make_publish_writer(
        window_metrics, lake, REJECT_PERIODS, partial(freshest, key=["period_start"])
    )
    return [start(writer, lake, REJECT_PERIODS, every)]


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into silver, exactly once across resends and a restart."""
    return replay(spark, data_dir, DELIVERIES, ingest_silver).silver().read()


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and flag windows whose reject rate exceeds the alert threshold."""
    return (
        replay(spark, data_dir, DELIVERIES, monitor_rejects).gold(REJECT_PERIODS).read()
    )
