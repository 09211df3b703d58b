"""Reports on rows rejected by cleaning and the effect of stricter or more lenient parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import DOTTED, ISO, US, DateStyle, date_style
from tillhouse.functions.money import sum_dollars
from tillhouse.operators.cleaning import (
    STANDARD_POLICY,
    CleaningPolicy,
    clean_lines,
    validate_lines,
)
from tillhouse.operators.joins import lookup
from tillhouse.schema import DELIVERY_LINE_KEY, MONTH_KEY
from tillhouse.sources.inputs import read_bronze, read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.workspace import materialize


def cleaning_funnel(
    bronze: DataFrame, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule in order, count the rows that fail it first and the rows remaining after it."""

    def build_step(rule_no: int, rule_name: str) -> Column:
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule_name).alias("rule"),
            expr(f"count_if(rule_no = {rule_no}) AS rejected"),
            expr(f"count_if(is_clean OR rule_no > {rule_no}) AS remaining"),
        )

    steps = array(*(build_step(i, rule.name) for i, rule in enumerate(policy.rules, 1)))
    return (
        validate_lines(bronze, policy).agg(steps.alias("steps")).select(inline("steps"))
    )


def summarise_by_date_style(
    bronze: DataFrame, styles: Sequence[DateStyle]
) -> DataFrame:
    """Aggregate clean line counts, sales and profit by month and source order date format."""
    with_raw_date = bronze.withColumn("written_date", col("order_date"))
    return (
        clean_lines(with_raw_date, CleaningPolicy(date_styles=tuple(styles)))
        .groupBy(
            *MONTH_KEY, date_style(col("written_date"), styles).alias("date_style")
        )
        .agg(
            count("*").alias("lines"),
            sum_dollars("sales").alias("sales"),
            sum_dollars("profit").alias("profit"),
        )
    )


def validate_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of accepted deliveries and a validation result for each delivery.

    A single unparseable ship date rejects the whole delivery, since it suggests that the sender's
    export is broken. Other deliveries are unaffected.
    """
    lines = deliveries.select(*DELIVERY_LINE_KEY, "ship_date").distinct()
    is_invalid = expr("ship_date IS NOT NULL AND try_cast(ship_date AS date) IS NULL")
    first_invalid = F.min(when(is_invalid, struct("line_no", "ship_date")))
    results = materialize(
        lines.groupBy("delivery_id").agg(
            count("*").alias("lines"),
            count_if(is_invalid).alias("bad_ship_dates"),
            first_invalid["line_no"].alias("first_bad_line_no"),
            first_invalid["ship_date"].alias("first_bad_value"),
            (count_if(is_invalid) == 0).alias("accepted"),
        )
    )
    rejected_ids = results.where("NOT accepted").select("delivery_id")
    return lookup(deliveries, rejected_ids, ["delivery_id"], "anti"), results


def load_deliveries_strictly(deliveries: DataFrame, silver: Table) -> DataFrame:
    """Append accepted deliveries' clean lines to silver; return results with stored line counts."""
    accepted, results = validate_deliveries(deliveries)
    silver.append_new(clean_lines(accepted), DELIVERY_LINE_KEY)
    stored_counts = (
        silver.read().groupBy("delivery_id").agg(count("*").alias("stored_lines"))
    )
    return results.join(stored_counts, "delivery_id", "left").fillna(
        {"stored_lines": 0}
    )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each cleaning rule, in the order the rules are applied."""
    return cleaning_funnel(read_bronze(spark, data_dir))


def silver_date_formats(
    spark: SparkSession, data_dir: str, styles: Sequence[DateStyle] = (ISO, US, DOTTED)
) -> DataFrame:
    """Report the lines per month that each additional order date format would recover."""
    return summarise_by_date_style(read_bronze(spark, data_dir), styles)


def ship_date_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries, rejecting any with an unparseable ship date, and report the results."""
    silver = Lake.create(spark, "ship_date_strict_gate").silver()
    return load_deliveries_strictly(
        read_input(spark, data_dir, "delivery_lines"), silver
    )
