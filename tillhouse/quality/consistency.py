"""Cross-column consistency checks for issues that single-column cleaning rules cannot detect."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tillhouse.functions.money import cents, cents_to_dollars, is_finite
from tillhouse.operators.rollups import aggregate_measures
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.workspace import materialize

# Minimum share of a location's lines that must agree on a parent location for it to be imputed.
MIN_AGREEMENT = Fraction(9, 10)

_AUDIT_COLUMNS = (
    *("order_id", "order_date", "customer_name", "product_name"),
    *("order_quantity", "unit_price", "discount", "sales"),
)


def audit_line_amounts(silver: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Return lines whose sales do not match quantity times unit price less the discount.

    ``implied_sales`` is the expected amount and ``excess_sales`` is actual minus expected.
    ``verdict`` is "too_high", "too_low" or "discount_lost". The last means the discount is zero
    but a valid discount would explain the sales, as happens when an unparseable discount is filled
    with zero. Lines with non-finite amounts are "unverifiable", and both derived amounts are null.
    """
    expected_cents = expr("rint(order_quantity * unit_price * (1 - discount) * 100)")
    diff_cents = col("gap_cents")
    status = (
        when(~is_finite("gap_cents"), "unverifiable")
        .when(F.abs(diff_cents) <= tolerance_cents, "consistent")
        .when(diff_cents > 0, "too_high")
        .when((col("discount") == 0) & (cents("sales") >= -diff_cents), "discount_lost")
        .otherwise("too_low")
    )
    return (
        silver.withColumn("gap_cents", cents("sales") - expected_cents)
        .withColumn("verdict", status)
        .where("verdict != 'consistent'")
        .select(
            *_AUDIT_COLUMNS,
            when(is_finite("gap_cents"), expected_cents / 100).alias("implied_sales"),
            when(is_finite("gap_cents"), diff_cents / 100).alias("excess_sales"),
            "verdict",
        )
    )


def _find_dominant_parent(
    locations: DataFrame,
    child_cols: Sequence[str],
    parent_col: str,
    min_share: Fraction,
) -> DataFrame:
    """Return each child's most frequent parent as ``usual``, if it has ``min_share`` of lines."""
    non_null = locations.dropna(subset=[*child_cols, parent_col])
    pair_counts = non_null.groupBy(*child_cols, parent_col).agg(
        F.sum("lines").alias("lines")
    )
    is_dominant = (
        F.max("lines") * min_share.denominator >= F.sum("lines") * min_share.numerator
    )
    mode = F.min(struct(-col("lines"), parent_col))[parent_col]
    parents = pair_counts.groupBy(*child_cols).agg(
        mode.alias("usual"), is_dominant.alias("agreed")
    )
    return parents.where("agreed").drop("agreed")


def impute_locations(
    silver: DataFrame, min_agreement: Fraction = MIN_AGREEMENT
) -> DataFrame:
    """Return locations missing a state or region, with values imputed from their other lines.

    If the region is known, only the city's lines in that region are used, so the imputed state
    never contradicts it. The state stays null if the city name is still ambiguous. The result can
    be joined back to silver to move sales out of the null groups of the gold tables.
    """
    locations = materialize(aggregate_measures(silver, "region", "state", "city"))
    state_by_city = _find_dominant_parent(locations, ["city"], "state", min_agreement)
    state_by_region_city = _find_dominant_parent(
        locations, ["region", "city"], "state", min_agreement
    )
    region_by_state = _find_dominant_parent(
        locations, ["state"], "region", min_agreement
    )
    imputed_state = expr("if(region IS NULL, state_anywhere, state_in_region)")
    return (
        locations.where("region IS NULL OR state IS NULL")
        .join(state_by_city.toDF("city", "state_anywhere"), "city", "left")
        .join(
            state_by_region_city.toDF("region", "city", "state_in_region"),
            ["region", "city"],
            "left",
        )
        .withColumn("likely_state", coalesce("state", imputed_state))
        .join(
            region_by_state.toDF("likely_state", "usual_region"), "likely_state", "left"
        )
        .select(
            "region",
            "state",
            "city",
            coalesce("region", "usual_region").alias("likely_region"),
            "likely_state",
            "lines",
            cents_to_dollars("sales_cents").alias("sales"),
        )
    )


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines whose sales are inconsistent with their quantity, price and discount."""
    return audit_line_amounts(read_clean(spark, data_dir))


def place_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states and regions from other lines with the same city or state."""
    return impute_locations(read_clean(spark, data_dir))
