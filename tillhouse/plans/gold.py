"""The gold layer: twelve business tables aggregated from silver.

Each table is declared once, as a ``GoldTable``. It can be computed alone from clean lines, or with
all the others by ``build_gold``, which scans silver twice instead of twelve times.

Two measures are named "orders": the summary counts distinct orders, the segment table counts lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, desc, grouping, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import cents_to_dollars, mean_dollars
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.rollups import as_facts, sums
from tillhouse.plans.silver import lake_with_silver
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_bronze, read_clean
from tillhouse.sources.lake import Lake
from tillhouse.sources.workspace import materialize, scratch_scope

# The aggregate expression over fact rows for each measure type.
_AGGREGATES = {
    "sales": lambda: cents_to_dollars("sum(sales_cents)"),
    "profit": lambda: cents_to_dollars("sum(profit_cents)"),
    "units": lambda: F.sum("quantity"),
    "lines": lambda: F.sum("lines"),
    "sales_per_line": lambda: mean_dollars(F.sum("sales_cents"), F.sum("lines")),
    "customers": lambda: count_distinct("customer_name"),
    "orders": lambda: count_distinct("order_id"),
}
_NON_ADDITIVE_MEASURES = {"customers", "orders"}

# Grains of the shared pre-aggregates, smallest first. Correlated columns share a grain.
SHARED_GRAINS = (
    ("product_category", "product_sub_category", "customer_segment"),
    ("region", "state", "city"),
    (*MONTH_KEY, "product_name"),
)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A gold table definition: its name, grouping keys and the type of each measure column.

    Rows are sorted by ``ranked_by`` descending if it is set, otherwise by key. If ``top`` is set,
    only that many rows are kept for each combination of the leading keys.
    """

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]
    ranked_by: str | None = None
    top: int | None = None

    @property
    def is_additive(self) -> bool:
        """Whether the table can be rolled up from pre-aggregates."""
        return _NON_ADDITIVE_MEASURES.isdisjoint(self.measures.values())

    def compute(self, silver: DataFrame) -> DataFrame:
        """Compute the table from clean lines. The result is unordered."""
        return self.roll_up(as_facts(silver))

    def roll_up(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate facts to this table's grain. The input must be at the same or a finer grain."""
        aggregates = (
            _AGGREGATES[kind]().alias(name) for name, kind in self.measures.items()
        )
        aggregated_df = facts_df.groupBy(*self.keys).agg(*aggregates)
        return aggregated_df if self.top is None else self.leaders(aggregated_df)

    def leaders(self, df: DataFrame) -> DataFrame:
        """Return the ``top`` rows per combination of the leading keys, with their ``ranking``."""
        *group_keys, item_key = self.keys
        return top_per_group(df, group_keys, [desc(self.ranked_by), item_key], self.top)

    def order(self) -> list[Column | str]:
        """Return the sort columns for presentation. They order the rows with no ties."""
        if self.top is not None:
            return [*self.keys[:-1], "ranking"]
        return [desc(self.ranked_by), *self.keys] if self.ranked_by else list(self.keys)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort this table's rows for presentation."""
        return df.orderBy(*self.order()) if self.keys else df

    def store(self, df: DataFrame, lake: Lake, version: str | None = None) -> None:
        """Overwrite the table in the lake, and mark it with ``version`` if given.

        Rows are sorted within each file, which avoids an extra shuffle.
        """
        sorted_df = df.sortWithinPartitions(*self.order()) if self.keys else df
        lake.gold(self.name).overwrite(sorted_df)
        if version is not None:
            lake.gold(self.name).stamp(version)

    def read(self, lake: Lake) -> DataFrame:
        """Read the table from the lake."""
        return lake.gold(self.name).read()


_MONEY_MEASURES = {"sales": "sales", "profit": "profit"}
_TOTAL_MONEY_MEASURES = {"total_sales": "sales", "total_profit": "profit"}

# The twelve gold tables. The dashboard and its users depend on these table and column names.
CATEGORY = GoldTable(
    "ventas_categoria",
    ("product_category",),
    _TOTAL_MONEY_MEASURES | {"total_quantity": "units"},
    ranked_by="total_sales",
)
SUBCATEGORY = GoldTable(
    "ventas_subcategoria",
    ("product_sub_category",),
    _TOTAL_MONEY_MEASURES | {"quantity": "units"},
    ranked_by="total_sales",
)
STATE = GoldTable("ventas_estado", ("state",), _MONEY_MEASURES, ranked_by="sales")
CITY = GoldTable("ventas_ciudad", ("city",), _MONEY_MEASURES, ranked_by="sales")
REGION = GoldTable("ventas_region", ("region",), _MONEY_MEASURES, ranked_by="sales")
MONTHLY_TOP5 = GoldTable(
    "top_5_productos_mensuales",
    (*MONTH_KEY, "product_name"),
    {"cantidad_vendida": "units"},
    ranked_by="cantidad_vendida",
    top=5,
)
PRODUCTS = GoldTable(
    "top_productos",
    ("product_name",),
    {"sales": "sales", "quantity": "units", "profit": "profit"},
    ranked_by="sales",
)
SEGMENT = GoldTable(
    "ventas_segmento",
    ("customer_segment",),
    _MONEY_MEASURES | {"orders": "lines"},
    ranked_by="sales",
)
YEARLY = GoldTable("ventas_anio", ("year",), _MONEY_MEASURES)
MONTHLY = GoldTable("ventas_mes", MONTH_KEY, _MONEY_MEASURES)
AVERAGE_TICKET = GoldTable("ticket_promedio", (), {"average_ticket": "sales_per_line"})
SUMMARY = GoldTable(
    "resumen",
    (),
    _TOTAL_MONEY_MEASURES
    | {"units_sold": "units", "customers": "customers", "orders": "orders"},
)

GOLD_TABLES = (
    CATEGORY,
    SUBCATEGORY,
    STATE,
    CITY,
    REGION,
    MONTHLY_TOP5,
    PRODUCTS,
    SEGMENT,
    YEARLY,
    MONTHLY,
    AVERAGE_TICKET,
    SUMMARY,
)


def aggregate_by_grains(
    facts_df: DataFrame, grains: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate to several grains in one scan, indexed by ``grain``. Their last keys must differ."""
    keys = dict.fromkeys(key for grain in grains for key in grain)
    grain_index = coalesce(
        *(when(grouping(grain[-1]) == 0, i) for i, grain in enumerate(grains))
    )
    grouped = facts_df.groupingSets([list(grain) for grain in grains], *keys)
    return grouped.agg(*sums(), grain_index.alias("grain"))


def filter_to_grain(
    totals_df: DataFrame, grains: Sequence[Sequence[str]], keys: Sequence[str]
) -> DataFrame:
    """Filter the output of ``aggregate_by_grains`` to the first grain containing all ``keys``."""
    grain_index = next(i for i, grain in enumerate(grains) if set(keys) <= set(grain))
    return totals_df.where(f"grain = {grain_index}")


@scratch_scope()
def build_gold(
    lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES, version: str | None = None
) -> None:
    """Overwrite gold tables from the lake's silver table, marking each with ``version`` if given.

    One scan pre-aggregates silver, and the additive tables are written from the result in
    parallel. A second, concurrent scan counts the summary's distinct customers and orders.
    """
    facts_df = as_facts(lake.silver().read())

    def write_table(table: GoldTable, source_df: DataFrame) -> None:
        table.store(table.roll_up(source_df), lake, version)

    def write_additive_tables(additive_tables: Sequence[GoldTable]) -> None:
        totals_df = materialize(
            aggregate_by_grains(facts_df, SHARED_GRAINS), partition_by=["grain"]
        )
        sources = (
            filter_to_grain(totals_df, SHARED_GRAINS, table.keys)
            for table in additive_tables
        )
        run_concurrently(
            lake.spark,
            (partial(write_table, *args) for args in zip(additive_tables, sources)),
        )

    jobs = [
        partial(write_table, table, facts_df)
        for table in tables
        if not table.is_additive
    ]
    if additive_tables := [table for table in tables if table.is_additive]:
        jobs.append(partial(write_additive_tables, additive_tables))
    run_concurrently(lake.spark, jobs)


# Maps each long-form column to its alternative names in the gold tables.
_LONG_FORM = {
    "label": tuple(
        key for grain in SHARED_GRAINS for key in grain if key not in MONTH_KEY
    ),
    "year": (),
    "month": (),
    "ranking": (),
    "sales": ("total_sales",),
    "profit": ("total_profit",),
    "quantity": ("total_quantity", "cantidad_vendida", "units_sold"),
    "orders": (),
    "customers": (),
    "average_ticket": (),
}


def read_gold_long_form(
    lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES
) -> DataFrame:
    """Read the given gold tables into a common schema, filling missing columns with null."""
    gold_df = lake.read_together("gold", [table.name for table in tables])

    def build_coalesce_expr(column: str, synonyms: Sequence[str]) -> str:
        source_cols = [name for name in (column, *synonyms) if name in gold_df.columns]
        exprs = (
            [f"string({name})" for name in source_cols]
            if column == "label"
            else source_cols
        )
        return f"coalesce({', '.join([*exprs, 'NULL'])}) AS {column}"

    return gold_df.selectExpr(
        "table_name", *(build_coalesce_expr(*item) for item in _LONG_FORM.items())
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, build all twelve gold tables and return them as one long-form DataFrame."""
    lake = lake_with_silver(read_bronze(spark, data_dir), "gold_build")
    build_gold(lake)
    return read_gold_long_form(lake)


def _build_single_table(
    table: GoldTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    lake = Lake.create(spark, table.name)
    table.store(table.compute(read_clean(spark, data_dir)), lake)
    return table.in_order(table.read(lake))


def gold_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales, profit and units by product category."""
    return _build_single_table(CATEGORY, spark, data_dir)


def gold_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales, profit and units by product sub-category."""
    return _build_single_table(SUBCATEGORY, spark, data_dir)


def gold_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales and profit by state."""
    return _build_single_table(STATE, spark, data_dir)


def gold_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales and profit by city name, regardless of state."""
    return _build_single_table(CITY, spark, data_dir)


def gold_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales and profit by region."""
    return _build_single_table(REGION, spark, data_dir)


def gold_monthly_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each month's top five products by units sold, breaking ties by name."""
    return _build_single_table(MONTHLY_TOP5, spark, data_dir)


def gold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales, units and profit by product, in descending order of sales."""
    return _build_single_table(PRODUCTS, spark, data_dir)


def gold_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales, profit and line count by customer segment."""
    return _build_single_table(SEGMENT, spark, data_dir)


def gold_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales and profit by calendar year."""
    return _build_single_table(YEARLY, spark, data_dir)


def gold_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales and profit by calendar month."""
    return _build_single_table(MONTHLY, spark, data_dir)


def gold_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the average ticket: mean sales per order line."""
    return _build_single_table(AVERAGE_TICKET, spark, data_dir)


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return total sales, profit and units, and exact customer and order counts."""
    return _build_single_table(SUMMARY, spark, data_dir)
