"""Detect duplicate lines, which inflate gold totals, and spelling variants, which split them.

Both reports are diagnostic only. Cleaning does not deduplicate lines or normalise text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, desc, expr, first

from tillhouse.functions.digests import DIGESTS, row_digests
from tillhouse.functions.money import cents, cents_to_dollars, sum_dollars
from tillhouse.functions.text import spelling_key
from tillhouse.operators.cleaning import clean_lines
from tillhouse.schema import SOURCE_COLUMNS
from tillhouse.sources.inputs import read_bronze, read_clean

LABEL_COLUMNS = (
    "customer_name",
    "customer_segment",
    "product_name",
    "product_category",
    "product_sub_category",
    "region",
    "state",
    "city",
)


def find_duplicate_lines(bronze: DataFrame) -> DataFrame:
    """Return clean lines whose raw text is duplicated, with the excess quantity and sales.

    Duplicates are matched on the reported values and 128 bits of hashes over all the raw text.
    This keeps the other sixteen columns, including long notes, out of the shuffle.
    """
    report_columns = ("order_id", "order_date", "customer_name", "product_name")
    return (
        clean_lines(bronze.withColumns(row_digests(SOURCE_COLUMNS)))
        .groupBy(*DIGESTS, *report_columns, "order_quantity", "sales")
        .agg(count("*").alias("copies"))
        .where("copies > 1")
        .withColumn("sales_cents", cents("sales"))
        .select(
            *report_columns,
            "copies",
            expr("order_quantity * (copies - 1)").alias("excess_quantity"),
            cents_to_dollars("sales_cents * (copies - 1)").alias("excess_sales"),
        )
    )


def find_label_variants(
    silver: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return spellings that differ from another only in case, whitespace or Unicode form.

    ``preferred`` is the most frequent spelling. Lines are pre-aggregated by exact spelling, so each
    spelling is normalised once and window partitions hold a label's spellings, not its lines.
    """
    spellings = (
        silver.unpivot("sales", list(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("lines"), sum_dollars("sales").alias("sales"))
        .withColumn("label", spelling_key("spelling"))
    )
    window = (
        Window.partitionBy("column_name", "label")
        .orderBy(desc("lines"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spellings.withColumns(
            {
                "preferred": first("spelling").over(window),
                "forms": count("*").over(window),
            }
        )
        .where("forms > 1")
        .select("column_name", "spelling", "preferred", "lines", "sales")
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order lines and how much they inflate gold sales."""
    return find_duplicate_lines(read_bronze(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label variants that split a gold group, along with the preferred spelling."""
    return find_label_variants(read_clean(spark, data_dir))
