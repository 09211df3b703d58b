"""From raw order lines to clean ones: read the cells, fill the gaps, apply the rules.

A row's fate depends on no other row, so everything here is a single pass without a shuffle and
works on streams as well as on tables. Columns that cleaning does not know pass through.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from tillhouse.functions.cells import expand_struct_once, try_cast_sql
from tillhouse.functions.dates import ISO, DateStyle, parse_date
from tillhouse.schema import COLUMN_TYPES, require_source_columns


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on the read and filled line. A null outcome breaks the rule."""

    name: str
    condition: str


# What a clean line must satisfy, in the order in which rejects are attributed.
RULES = (
    Rule(
        "required",
        "customer_name IS NOT NULL AND product_name IS NOT NULL AND order_date IS NOT NULL"
        " AND sales IS NOT NULL AND NOT isnan(sales)",
    ),
    Rule("discount", "discount BETWEEN 0 AND 0.5"),
    Rule("order_quantity", "order_quantity > 0"),
    Rule("sales", "sales > 0"),
    Rule("profit", "profit >= 0"),
    Rule("unit_price", "unit_price > 0"),
    Rule("shipping_cost", "shipping_cost >= 0"),
)

# Columns in which a missing, unreadable or NaN cell means zero.
ZERO_FILL_COLUMNS = ("discount", "shipping_cost", "profit", "product_base_margin")

# The standard rules do not test these typed columns, so a job that ignores them never reads them.
_UNVALIDATED_COLUMNS = (
    "ship_date",
    "number_of_records",
    "customer_age",
    "product_base_margin",
)


@dataclass(frozen=True)
class CleaningPolicy:
    """How strictly to clean.

    ``date_styles`` are tried in turn on an order date that is text. With ``strict_ship_date`` an
    unreadable ship date on a kept line fails the job instead of becoming null.
    """

    rules: tuple[Rule, ...] = RULES
    date_styles: tuple[DateStyle, ...] = (ISO,)
    strict_ship_date: bool = False

    def with_rule(self, name: str, condition: str) -> "CleaningPolicy":
        """This policy with the named rule changed, or added at the end if it is new."""
        rules = {rule.name: rule for rule in self.rules} | {name: Rule(name, condition)}
        return replace(self, rules=tuple(rules.values()))

    def is_clean(self) -> Column:
        """Whether a read line breaks no rule; null counts as no."""
        return expr(" AND ".join(f"({rule.condition})" for rule in self.rules))

    def first_broken_rule(self) -> Column:
        """The number, from 1, of the first rule that a read line breaks; null if it is clean."""
        cases = (
            f"WHEN ({rule.condition}) IS NOT TRUE THEN {number}"
            for number, rule in enumerate(self.rules, start=1)
        )
        return expr(f"CASE {' '.join(cases)} END")

    def broken_rules(self) -> Column:
        """The names of all the rules that a read line breaks, in rule order."""
        broken = (
            when(expr(f"({r.condition}) IS NOT TRUE"), r.name) for r in self.rules
        )
        return array_compact(array(*broken))


STANDARD_POLICY = CleaningPolicy()
KEEP_LOSSES_POLICY = STANDARD_POLICY.with_rule("profit", "profit > double('-Infinity')")


def _build_cast_expressions(
    source: Mapping[str, DataType], strict_ship_date: bool
) -> dict[str, str]:
    """SQL for the read and filled value of each typed column, given the types that it comes in."""
    values = {
        name: try_cast_sql(name, source[name], target)
        for name, target in COLUMN_TYPES.items()
    }
    if strict_ship_date:
        failure = "if(ship_date IS NULL, NULL, raise_error('Unreadable ship date: ' || ship_date))"
        values["ship_date"] = f"coalesce({values['ship_date']}, {failure})"
    return values | {
        name: f"coalesce(nanvl({values[name]}, 0D), 0D)" for name in ZERO_FILL_COLUMNS
    }


def parse_lines(
    bronze: DataFrame, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """Every row with typed and filled values and its year, month and quarter; none is dropped."""
    source = {field.name.lower(): field.dataType for field in bronze.schema}
    require_source_columns(source)
    if policy.date_styles != (ISO,) and isinstance(source["order_date"], StringType):
        bronze = bronze.withColumn(
            "order_date", parse_date(col("order_date"), policy.date_styles)
        )

    values = _build_cast_expressions(source, policy.strict_ship_date)
    tested = {
        name: f"_read_{name}" for name in values if name not in _UNVALIDATED_COLUMNS
    }
    parsed = ", ".join(f"{values[name]} AS {alias}" for name, alias in tested.items())
    calendar = {
        part: f"{part}({tested['order_date']})" for part in ("year", "month", "quarter")
    }
    return (
        bronze.select("*", expand_struct_once(f"struct({parsed})"))
        .withColumns(
            {name: expr(sql) for name, sql in (values | tested | calendar).items()}
        )
        .drop(*tested.values())
    )


def clean_lines(
    bronze: DataFrame, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """The rows that break no rule, in their silver form. Repeated rows stay."""
    return parse_lines(bronze, policy).where(policy.is_clean())


def validate_lines(
    bronze: DataFrame, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """Every read row with ``rule_no``, its first broken rule or null, and ``is_clean``."""
    return (
        parse_lines(bronze, policy)
        .withColumn("rule_no", policy.first_broken_rule())
        .withColumn("is_clean", isnull("rule_no"))
    )


def get_rejected_lines(
    bronze: DataFrame, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """The rows that cleaning drops, as they came, with ``first_rule`` and all ``broken_rules``."""
    return (
        validate_lines(bronze.withColumn("_raw", struct("*")), policy)
        .where("NOT is_clean")
        .withColumn("broken_rules", policy.broken_rules())
        .select("_raw.*", get("broken_rules", 0).alias("first_rule"), "broken_rules")
    )
