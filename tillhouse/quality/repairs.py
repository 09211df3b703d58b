"""Recover quarantined rows whose values are malformed but unambiguous."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, regexp_replace

from tillhouse.functions.dates import DOTTED, US, DateStyle, parse_date
from tillhouse.functions.money import sum_dollars
from tillhouse.operators.cleaning import STANDARD_POLICY, CleaningPolicy, clean_lines
from tillhouse.plans.silver import QUARANTINE, store_quarantine
from tillhouse.sources.inputs import read_bronze
from tillhouse.sources.lake import Lake

RECOVERED_LINES = "recovered_lines"

# Number format repairs, each a regex matching the whole value and its parseable replacement.
_DOLLAR_SIGN = (r"\$(\d+(?:\.\d+)?)", "$1")
_DECIMAL_COMMA = (r"(-?\d+),(\d\d?)", "$1.$2")
_PERCENT = (r"(\d+(?:\.\d+)?)%", "$1e-2")
_ZERO_FRACTION = (r"(\d+)\.0+", "$1")

_REPAIRS = {
    "order_quantity": (_ZERO_FRACTION,),
    "discount": (_PERCENT, _DECIMAL_COMMA),
    "sales": (_DOLLAR_SIGN, _DECIMAL_COMMA),
    "profit": (_DOLLAR_SIGN, _DECIMAL_COMMA),
    "shipping_cost": (_DOLLAR_SIGN, _DECIMAL_COMMA),
    "unit_price": (_DOLLAR_SIGN, _DECIMAL_COMMA),
}


def _apply_repair(cell: Column, repair: tuple[str, str]) -> Column:
    pattern, replacement = repair
    return regexp_replace(cell, rf"^\s*{pattern}\s*$", replacement)


def repair_cells(
    raw: DataFrame, styles: Sequence[DateStyle] = (US, DOTTED)
) -> DataFrame:
    """Normalise raw strings such as ``$5.00``, ``5,00``, ``10%``, ``3.0`` and non-ISO dates.

    Expects all-string input. Ambiguous values such as ``1,234`` are left unchanged.
    """
    number_exprs = {
        name: reduce(_apply_repair, repairs, col(name))
        for name, repairs in _REPAIRS.items()
    }
    date_exprs = {
        name: coalesce(parse_date(col(name), styles).cast("string"), name)
        for name in ("order_date", "ship_date")
    }
    return raw.withColumns(number_exprs | date_exprs)


def recover_quarantine(
    lake: Lake, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """Write quarantined rows that pass cleaning after repair, and count them by first failed rule.

    Recovered rows go to a separate table in the silver format, so published metrics change only if
    the rows are explicitly loaded.
    """
    quarantine = lake.silver(QUARANTINE).read()
    recovered = lake.silver(RECOVERED_LINES)
    recovered.overwrite(clean_lines(repair_cells(quarantine), policy))
    return (
        recovered.read()
        .select("first_rule", "sales")
        .unionByName(quarantine.select("first_rule"), allowMissingColumns=True)
        .groupBy("first_rule")
        .agg(
            count_if(isnull("sales")).alias("rejected"),
            count("sales").alias("recovered"),
            sum_dollars("sales", where="sales IS NOT NULL").alias("recovered_sales"),
        )
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows, repair unambiguous format errors and report the recovered rows."""
    lake = Lake.create(spark, "quarantine_repair")
    store_quarantine(read_bronze(spark, data_dir), lake)
    return recover_quarantine(lake)
