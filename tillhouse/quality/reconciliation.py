"""Reconcile row counts and sales between bronze and the stored silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tillhouse.functions.money import is_finite, sum_dollars
from tillhouse.operators.cleaning import STANDARD_POLICY, CleaningPolicy, validate_lines
from tillhouse.plans.gold import MONTHLY
from tillhouse.plans.silver import lake_with_silver
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_bronze
from tillhouse.sources.lake import Lake

_METRIC_COLUMNS = (
    "bronze_rows",
    "rejected_rows",
    "silver_rows",
    "bronze_sales",
    "rejected_sales",
    "gold_sales",
)


def reconcile(
    bronze: DataFrame, lake: Lake, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return monthly row counts and sales for bronze, its rejected rows and the stored tables.

    In a consistent lake, bronze equals rejected plus stored. Rows without a parseable date are
    grouped under a null month, and months found only in the lake have zeros for bronze.
    """
    bronze_totals = (
        validate_lines(bronze, policy)
        .withColumn("is_finite", is_finite("sales"))
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~col("is_clean")).alias("rejected_rows"),
            sum_dollars("sales", where="is_finite").alias("bronze_sales"),
            sum_dollars("sales", where="is_finite AND NOT is_clean").alias(
                "rejected_sales"
            ),
        )
    )
    silver_totals = (
        lake.silver().read().groupBy(*MONTH_KEY).agg(count("*").alias("silver_rows"))
    )
    gold_totals = MONTHLY.read(lake).select(
        *MONTH_KEY, col("sales").alias("gold_sales")
    )
    return (
        bronze_totals.unionByName(silver_totals, allowMissingColumns=True)
        .unionByName(gold_totals, allowMissingColumns=True)
        .groupBy(*MONTH_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and monthly gold, then reconcile rows and sales against bronze by month."""
    bronze = read_bronze(spark, data_dir)
    lake = lake_with_silver(bronze, "layer_reconciliation")
    MONTHLY.store(MONTHLY.compute(lake.silver().read()), lake)
    return reconcile(bronze, lake)
