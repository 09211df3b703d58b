"""Detect days on which a region's export was missing, truncated or loaded twice.

None of these failures violates a cleaning rule. A repeated export is detected by its duplicate
lines; the others require a baseline of comparable days. The baseline uses order counts because
orders arrive independently, whereas lines are clustered by order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    median,
    sequence,
    sqrt,
    unix_date,
    when,
)

from tillhouse.functions.digests import DIGESTS, row_digests
from tillhouse.functions.money import cents_to_dollars
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.rollups import sums, aggregate_measures
from tillhouse.schema import SOURCE_COLUMNS
from tillhouse.sources.inputs import AS_OF, read_input

# A day is flagged as repeated if its duplicate lines reach both this count and this share.
MIN_COPIES, MIN_COPY_SHARE = 2, 0.25

# A day is an outlier if its orders are outside these multiples of the baseline and its z-score
# exceeds the threshold.
LOW_FACTOR, HIGH_FACTOR = 0.7, 1.5
Z_SCORE_THRESHOLD = 3.5

_REGION_DAY_KEY = ("region", "order_date")
_METRIC_COLUMNS = ("lines", "copied_lines", "orders", "sales_cents")

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def detect_daily_anomalies(
    silver: DataFrame, as_of: date = AS_OF, weeks: int = 4
) -> DataFrame:
    """Return each region's days before ``as_of`` flagged "missing", "low", "high" or "repeated".

    The baseline, ``usual_orders``, is the median for the same weekday over ``weeks`` weeks on
    either side, making it robust to weekly seasonality, trends and other anomalies. Random
    variation is estimated per region, with Poisson noise as a lower bound. A day with no lines is
    flagged only if the region had lines in the preceding ``weeks`` weeks.
    """
    peer_orders = when(col("offset") != 0, col("orders"))
    # Exploding each day onto its comparison dates also creates rows for days with no lines.
    daily_metrics = (
        _aggregate_daily_metrics(silver.where(col("order_date") < lit(as_of)))
        .withColumn(
            "offset", explode(sequence(lit(-7 * weeks), lit(7 * weeks), lit(7)))
        )
        .groupBy("region", date_add("order_date", "offset").alias("order_date"))
        .agg(
            *(
                expr(f"sum(if(offset = 0, {name}, 0)) AS {name}")
                for name in _METRIC_COLUMNS
            ),
            when(count(peer_orders) >= 2, median(peer_orders)).alias("usual_orders"),
        )
    )
    orders = col("orders")
    baseline = col("usual_orders")
    duplicates = col("copied_lines")
    # The Anscombe transform (1948) gives Poisson counts a standard deviation of about 1.
    deviation = 2 * F.abs(sqrt(orders + 0.375) - sqrt(baseline + 0.375))
    region_window = Window.partitionBy("region")
    robust_std = _MAD_SCALE_FACTOR * median(when(col("lines") > 0, deviation)).over(
        region_window
    )
    trailing_window = region_window.orderBy(unix_date("order_date")).rangeBetween(
        -7 * weeks, 0
    )
    is_active = (F.sum("lines").over(trailing_window) > 0) & (
        col("order_date") < lit(as_of)
    )
    is_outlier = is_active & (
        deviation > Z_SCORE_THRESHOLD * greatest(robust_std, lit(1))
    )
    anomaly_type = (
        when(
            (duplicates >= MIN_COPIES) & (duplicates >= MIN_COPY_SHARE * col("lines")),
            "repeated",
        )
        .when(is_outlier & (col("lines") == 0), "missing")
        .when(is_outlier & (orders < LOW_FACTOR * baseline), "low")
        .when(is_outlier & (orders > HIGH_FACTOR * baseline), "high")
    )
    sales = cents_to_dollars("sales_cents").alias("sales")
    classified = daily_metrics.select(
        *_REGION_DAY_KEY,
        *_METRIC_COLUMNS[:-1],
        "usual_orders",
        sales,
        anomaly_type.alias("verdict"),
    )
    return classified.where("verdict IS NOT NULL")


def _aggregate_daily_metrics(silver: DataFrame) -> DataFrame:
    digests = row_digests([name for name in SOURCE_COLUMNS if name in silver.columns])
    return (
        aggregate_measures(
            silver.withColumns(digests), *_REGION_DAY_KEY, "order_id", *DIGESTS
        )
        .groupBy(*_REGION_DAY_KEY)
        .agg(
            *sums(["lines", "sales_cents"]),
            F.sum(col("lines") - 1).alias("copied_lines"),
            count_distinct("order_id").alias("orders"),
        )
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose regional export was missing, truncated or loaded twice."""
    return detect_daily_anomalies(
        clean_lines(read_input(spark, data_dir, "regional_lines"))
    )
