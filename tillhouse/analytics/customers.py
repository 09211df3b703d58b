"""Customer value and retention. Customers are keyed by exact name, including the walk-in name."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    lit,
    lower,
    months_between,
    trim,
    trunc,
)

from tillhouse.functions.money import cents_to_dollars, sum_dollars, sum_cents
from tillhouse.operators.ranking import quantile, with_running_totals
from tillhouse.sources.inputs import AS_OF, read_clean
from tillhouse.sources.workspace import materialize

# The metric for each score, signed so that higher is better.
_RFM_METRICS = {"r_score": "-recency_days", "f_score": "orders", "m_score": "sales"}


def customer_activity(silver: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's recency in days, order count and sales from lines before ``as_of``."""
    return (
        silver.where(col("order_date") < lit(as_of))
        .groupBy("customer_name")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("orders"),
            sum_dollars("sales").alias("sales"),
        )
    )


def rfm_scores(silver: DataFrame, as_of: date = AS_OF, levels: int = 5) -> DataFrame:
    """Return customer activity with recency, frequency and monetary scores from 1 to ``levels``.

    With five levels, a score rises by one for each full 20% of customers that rank strictly lower.
    This equals the number of exact quintile cutoffs below the customer's value, so the cutoffs are
    computed once and customers are scored without a sort or join.
    """
    customers = materialize(customer_activity(silver, as_of))
    metrics = {
        score: expr(f"double({metric})") for score, metric in _RFM_METRICS.items()
    }
    histogram = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("customers"))
    )
    cutoffs = [
        quantile("merit", "customers", Fraction(i, levels)) for i in range(1, levels)
    ]
    cumulative_counts = with_running_totals(
        histogram, ["score"], ["merit"], ["customers"]
    )
    thresholds = dict(cumulative_counts.groupBy("score").agg(array(cutoffs)).collect())
    scores = {
        score: sum(
            ((metric > value).cast("int") for value in thresholds.get(score, ())),
            lit(1),
        )
        for score, metric in metrics.items()
    }
    return customers.withColumns(scores)


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Return active customers, retention and sales by first-purchase month and months elapsed.

    Lines are pre-aggregated by customer and month, so the number of months bounds both windows.
    """
    first_month = F.min("bought_in").over(Window.partitionBy("customer_name"))
    months_since = months_between("bought_in", "cohort_month").cast("int")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        silver.groupBy("customer_name", trunc("order_date", "month").alias("bought_in"))
        .agg(sum_cents("sales").alias("cents"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("customers"), cents_to_dollars("sum(cents)").alias("sales")
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            "customers / cohort_size AS retention",
            "sales",
        )
    )


def segment_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment, trimmed and lowercased.

    Each day takes its most frequent segment, with ties going to the first in sort order.
    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current record. Lines
    are pre-aggregated by day, so the number of days bounds each window partition.
    """
    segment = lower(trim("customer_segment")).alias("segment")
    customer_window = Window.partitionBy("customer_name").orderBy("valid_from")
    return (
        silver.where("customer_segment IS NOT NULL")
        .groupBy("customer_name", col("order_date").alias("valid_from"), segment)
        .count()
        .repartition("customer_name")
        .groupBy("customer_name", "valid_from")
        .agg(expr("min(struct(-count, segment)).segment AS segment"))
        .withColumn("previous_segment", lag("segment").over(customer_window))
        .where("segment IS DISTINCT FROM previous_segment")
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select(
            "customer_name", "valid_from", "valid_to", "segment", "previous_segment"
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score every customer from 1 to 5 on recency, number of orders and sales."""
    return rfm_scores(read_clean(spark, data_dir), as_of)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and sales by month of first purchase."""
    return cohort_retention(read_clean(spark, data_dir))


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history as an SCD Type 2 dimension."""
    return segment_history(read_clean(spark, data_dir))
