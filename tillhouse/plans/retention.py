"""Data retention: remove the PII of inactive customers without changing any gold metric."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, uuid, when

from tillhouse.functions.money import cents_to_dollars
from tillhouse.operators.rollups import aggregate_measures
from tillhouse.plans.amendments import Amendments, name_digest
from tillhouse.plans.silver import build_silver
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import PartitionedTable
from tillhouse.sources.workspace import materialize, scratch_scope

INACTIVE_SINCE = date(2023, 1, 1)
ALIAS_PREFIX = "anonymous:"


@scratch_scope()
def anonymise_inactive(silver: PartitionedTable, inactive_since: date) -> None:
    """Anonymise customers with no order lines on or after ``inactive_since``.

    Age and notes are set to null. Each name is replaced by one random alias that cannot be derived
    from it, so all lines and the distinct customer count are preserved. Aliases are recorded first
    and applied by every later writer of silver, so no correction, append or reload restores a
    name. Only affected month partitions are rewritten, and a rerun rewrites nothing.

    Bronze, the quarantine and the journal still contain the names, and anyone who can read the
    alias table can check it for a name by hashing that name.
    """
    amendments = Amendments(silver)
    silver.recover()
    silver_df = silver.read()
    cutoff = lit(inactive_since)
    existing_aliases_df = amendments.aliases.read().where(col("until") >= cutoff)
    new_aliases_df = materialize(
        silver_df.where(~col("customer_name").startswith(ALIAS_PREFIX))
        .groupBy("customer_name")
        .agg(F.max("order_date").alias("last_order"))
        .where(col("last_order") < cutoff)
        .select(name_digest().alias("name_digest"))
        .join(existing_aliases_df, "name_digest", "anti")
        .withColumns({"alias": concat(lit(ALIAS_PREFIX), uuid()), "until": cutoff})
    )
    if not new_aliases_df.isEmpty():
        amendments.aliases.append(new_aliases_df)
    candidates_df = silver_df.where(col("year") <= inactive_since.year)
    pending_df = amendments.still_named(
        candidates_df.select("customer_name", "order_date", *MONTH_KEY)
    )
    if partitions := silver.partitions_of(pending_df):
        silver.replace_partitions(
            amendments.anonymised(silver.read_partitions(partitions))
        )


def summarise_anonymisation_by_year(silver: DataFrame) -> DataFrame:
    """Return yearly sales with the total and anonymised counts of lines and customers."""
    is_alias = col("customer_name").startswith(ALIAS_PREFIX)
    return (
        aggregate_measures(silver, "year", "customer_name")
        .groupBy("year")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(is_alias, col("lines")).otherwise(0)).alias("anonymous_lines"),
            count("*").alias("customers"),
            count_if(is_alias).alias("anonymous_customers"),
            cents_to_dollars("sum(sales_cents)").alias("sales"),
        )
    )


def silver_anonymisation(
    spark: SparkSession, data_dir: str, inactive_since: date = INACTIVE_SINCE
) -> DataFrame:
    """Write silver, anonymise inactive customers in place and return a yearly summary."""
    silver = Lake.create(spark, "silver_anonymisation").silver(partition_by=MONTH_KEY)
    build_silver(read_bronze(spark, data_dir), silver)
    anonymise_inactive(silver, inactive_since)
    return summarise_anonymisation_by_year(silver.read())
