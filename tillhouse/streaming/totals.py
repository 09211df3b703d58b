"""Incremental aggregation of dashboard metrics from the delivery stream.

Running totals are held in streaming state, and each micro-batch emits only those it updated. Its
cost therefore scales with the number of new lines rather than the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import cents_to_dollars, mean_dollars, sum_cents
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.rollups import MEASURE_COLUMNS, as_facts, sums
from tillhouse.plans.gold import MONTHLY_TOP5
from tillhouse.schema import DELIVERY_LINE_KEY
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.workspace import cached
from tillhouse.streaming.inbox import DELIVERIES, replay
from tillhouse.streaming.ingest import clean_and_deduplicate
from tillhouse.streaming.running import (
    first_arrivals,
    freshest,
    make_batch_publisher,
    make_publish_writer,
    start,
)

ALLOWED_LATENESS_DAYS = 7
DAILY_SALES = "daily_sales"
LATE_LINES = "late_lines"
LIVE_BEST_SELLERS = "live_best_sellers"
LIVE_KPIS = "live_kpis"


def keep_daily_sales(
    deliveries: DataFrame,
    lake: Lake,
    every: str | None = None,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> list[StreamingQuery]:
    """Maintain sales per order date and region, allowing ``days_open`` days of lateness.

    Lines received after that are aggregated separately and appended to the late lines table.
    Lateness is derived from each line's own dates, so it does not depend on processing order.
    One deduplicated stream feeds both tables, and only late lines are shuffled with all columns.
    """
    group_keys = ("order_date", "region")
    is_late = datediff(utc_day("received_at"), "order_date") > days_open
    lines = (
        clean_lines(deliveries)
        .select(
            *DELIVERY_LINE_KEY,
            *group_keys,
            "sales",
            "profit",
            when(is_late, struct("*")).alias("late"),
        )
        .transform(first_arrivals, DELIVERY_LINE_KEY, lake)
    )
    agg_exprs = {
        "lines": count_if(isnull("late")),
        "sales": sum_cents("sales", where="late IS NULL"),
        "profit": sum_cents("profit", where="late IS NULL"),
        "late_lines": count("late"),
        "late_sales": sum_cents("sales", where="late IS NOT NULL"),
    }

    def merge_totals(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*group_keys).agg(*sums(list(agg_exprs)))

    def convert_to_dollars(daily_totals: DataFrame) -> DataFrame:
        return daily_totals.withColumns(
            {name: cents_to_dollars(name) for name in ("sales", "profit", "late_sales")}
        )

    publish_batch = make_batch_publisher(
        lake, DAILY_SALES, merge_totals, convert_to_dollars
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_partition = Table(
            lake.spark, f"{lake.silver(LATE_LINES).path}/batch={batch_id}"
        )
        with cached(batch_df):
            late_partition.overwrite(
                batch_df.where("late IS NOT NULL").select("late.*")
            )
            batch_totals = batch_df.groupBy(*group_keys).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
            publish_batch(batch_totals, batch_id)

    return [
        start(lines.writeStream.foreachBatch(write_batch), lake, DAILY_SALES, every)
    ]


def keep_best_sellers(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each month's top five products by units sold, with no limit on lateness.

    State holds unit totals for all products, so one that drops out of the top five can re-enter
    with its full total. Totals only increase, so only the previous top five and the products
    updated by the batch need to be read and ranked.
    """
    group_keys = MONTHLY_TOP5.keys
    lines = clean_and_deduplicate(deliveries, lake, *group_keys, "order_quantity")
    units_sold = lines.groupBy(*group_keys).agg(
        F.sum("order_quantity").alias(MONTHLY_TOP5.ranked_by)
    )

    def rerank_products(candidates: DataFrame) -> DataFrame:
        return MONTHLY_TOP5.leaders(freshest(candidates, group_keys))

    writer = make_publish_writer(units_sold, lake, LIVE_BEST_SELLERS, rerank_products)
    return [start(writer, lake, LIVE_BEST_SELLERS, every)]


def keep_kpis(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Publish the six KPIs after every batch, with exact distinct customer and order counts.

    State holds one row per customer, one per order and one for the grand total, each with the
    first and last batch time at which it was seen. If the two match, the customer or order is new
    and increments the previous batch's count. The aggregation is combined map-side, which avoids
    skew from sending all of the walk-in customer's lines to one task.
    """
    lines = clean_and_deduplicate(
        deliveries,
        lake,
        "customer_name",
        "order_id",
        "order_quantity",
        "sales",
        "profit",
    )
    unpivot_expr = "stack(3, 'customers', customer_name, 'orders', order_id, 'all', '') AS (kind, name)"
    kpi_updates = (
        as_facts(lines)
        .selectExpr(unpivot_expr, "current_timestamp() AS batch_time", *MEASURE_COLUMNS)
        .where("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"), *sums())
        .selectExpr(
            "bigint(is_new AND kind = 'customers') AS customers",
            "bigint(is_new AND kind = 'orders') AS orders",
            *(f"if(kind = 'all', {name}, NULL) AS {name}" for name in MEASURE_COLUMNS),
        )
    )
    writer = make_publish_writer(
        kpi_updates, lake, LIVE_KPIS, _merge_running_totals, _format_kpis
    )
    return [start(writer, lake, LIVE_KPIS, every)]


def _merge_running_totals(parts: DataFrame) -> DataFrame:
    latest_measures = (max_by(name, "lines").alias(name) for name in MEASURE_COLUMNS)
    return parts.agg(*sums(["customers", "orders"]), *latest_measures)


def _format_kpis(running: DataFrame) -> DataFrame:
    return running.select(
        cents_to_dollars("sales_cents").alias("total_sales"),
        cents_to_dollars("profit_cents").alias("total_profit"),
        col("quantity").alias("units_sold"),
        zeroifnull("customers").alias("customers"),
        zeroifnull("orders").alias("orders"),
        mean_dollars(col("sales_cents"), col("lines")).alias("average_ticket"),
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into daily sales per region, routing late lines to a separate table."""
    return (
        replay(spark, data_dir, DELIVERIES, keep_daily_sales).gold(DAILY_SALES).read()
    )


def stream_monthly_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into each month's five best-selling products."""
    return (
        replay(spark, data_dir, DELIVERIES, keep_best_sellers)
        .gold(LIVE_BEST_SELLERS)
        .read()
    )


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the dashboard's six KPIs."""
    return replay(spark, data_dir, DELIVERIES, keep_kpis).gold(LIVE_KPIS).read()
