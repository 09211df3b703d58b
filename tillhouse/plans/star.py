"""Model silver as a star schema for BI tools: a narrow fact table and three dimensions.

Dimensions and facts are append-only, so surrogate keys stay stable. Dimension members are written
before the facts that reference them, so a partially completed load is safe to rerun.
"""

from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.joins import hybrid_lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schema import DELIVERY_LINE_KEY
from tillhouse.sources.inputs import read_clean, read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.workspace import materialize, scratch_scope

# Attribute columns per dimension. A member is one distinct combination, using null-safe equality.
# The largest is listed first so it is joined last, once keys have replaced the other attributes.
DIMENSIONS = {
    "customer": ("customer_name", "customer_segment"),
    "product": ("product_name", "product_category", "product_sub_category"),
    "place": ("region", "state", "city"),
}

_FACT_COLUMNS = ("order_id", "order_date", "order_quantity", "sales", "profit")
_ATTRIBUTES = tuple(column for columns in DIMENSIONS.values() for column in columns)
_HISTORY = "history"

# All dimensions share generic label columns so their members can be extracted and keyed together.
_DIMENSION_IDS = {name: dim_id for dim_id, name in enumerate(DIMENSIONS, start=1)}
_LABEL_COLUMNS = tuple(f"label_{n}" for n in range(max(map(len, DIMENSIONS.values()))))


class StarSchema:
    """The fact table and three dimension tables in a lake's ``star`` folder."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.facts = lake.table("star", "sales")

    def dimension(self, name: str) -> Table:
        """Return a dimension table: one row per member, with ``<name>_key`` starting at 1."""
        columns = ", ".join(f"{column} string" for column in DIMENSIONS[name])
        return self._lake.table("star", name, schema=f"{name}_key bigint, {columns}")

    @scratch_scope()
    def load_history(self, silver: DataFrame) -> None:
        """Write historical clean lines as load 1, unless that load has already completed."""
        if not self.facts.holds(_HISTORY):
            missing_keys = (
                name for name in DELIVERY_LINE_KEY if name not in silver.columns
            )
            keyed = silver.withColumns(
                dict.fromkeys(missing_keys, lit(None).cast("bigint"))
            )
            lines = materialize(
                keyed.select(*_FACT_COLUMNS, *_ATTRIBUTES, *DELIVERY_LINE_KEY)
            )
            self.facts.overwrite(self._facts_of(lines, 1)).stamp(_HISTORY)

    @scratch_scope()
    def load_deliveries(self, deliveries: DataFrame, load_no: int) -> None:
        """Append clean delivery lines not yet in the fact table, and any new dimension members."""
        incoming = clean_lines(deliveries).select(
            *_FACT_COLUMNS, *_ATTRIBUTES, *DELIVERY_LINE_KEY
        )
        new_lines = materialize(self.facts.unseen(incoming, DELIVERY_LINE_KEY))
        if not new_lines.isEmpty():
            self.facts.append(self._facts_of(new_lines, load_no))

    def read(self) -> DataFrame:
        """Return all facts joined to the keys and attributes of the three dimensions."""
        joined = facts = self.facts.read()
        for name in DIMENSIONS:
            joined = hybrid_lookup(
                joined, self.dimension(name).read(), [f"{name}_key"], facts
            )
        dim_columns = (
            c for name, columns in DIMENSIONS.items() for c in (f"{name}_key", *columns)
        )
        return joined.select("load_no", *_FACT_COLUMNS, *dim_columns)

    def _facts_of(self, lines: DataFrame, load_no: int) -> DataFrame:
        members = materialize(
            _extract_dimension_members(lines), partition_by=["dimension"]
        )
        self._add_members(members)
        facts = lines
        for name, columns in reversed(DIMENSIONS.items()):
            member = struct(*columns).alias("member")
            with_member = facts.select("*", member).drop(*columns)
            counts = _select_dimension(name, members).select(member, "lines")
            keyed = hybrid_lookup(
                with_member, self._keys(name), ["member"], counts, weight="lines"
            )
            facts = keyed.drop("member")
        keys = (f"{name}_key" for name in DIMENSIONS)
        return facts.select(
            *_FACT_COLUMNS, *DELIVERY_LINE_KEY, *keys, lit(load_no).alias("load_no")
        )

    def _keys(self, name: str) -> DataFrame:
        # Using a struct as the join key makes the attribute comparison null-safe.
        member = struct(*DIMENSIONS[name]).alias("member")
        return self.dimension(name).read().select(member, f"{name}_key")

    def _add_members(self, incoming: DataFrame) -> None:
        member = struct("dimension", *_LABEL_COLUMNS).alias("member")
        new, max_keys = incoming.select(member), dict.fromkeys(DIMENSIONS, 0)
        if existing_dims := [
            name for name in DIMENSIONS if self.dimension(name).exists()
        ]:
            existing = self._lake.read_together("star", existing_dims)
            max_exprs = (
                zeroifnull(F.max(f"{name}_key")).alias(name) for name in existing_dims
            )
            max_keys |= existing.agg(*max_exprs).first().asDict()
            dim_ids = (
                when(col("table_name") == name, _DIMENSION_IDS[name])
                for name in existing_dims
            )
            new = new.join(
                _to_dimension_labels(existing, coalesce(*dim_ids)).select(member),
                "member",
                "anti",
            )
        new = new.select("member.*", lit(1).alias("count"))
        counted = with_running_totals(new, ["dimension"], _LABEL_COLUMNS, ["count"])
        numbered = materialize(
            counted.drop("count", "total_count"), partition_by=["dimension"]
        )

        def append_members(name: str) -> None:
            key = (col("running_count") + max_keys[name]).alias(f"{name}_key")
            self.dimension(name).append(
                _select_dimension(name, numbered).select(key, *DIMENSIONS[name])
            )

        run_concurrently(
            self._lake.spark, (partial(append_members, name) for name in DIMENSIONS)
        )


def _to_dimension_labels(df: DataFrame, dimension_id: Column) -> DataFrame:
    """Select the dimension ID and its attributes as ``_LABEL_COLUMNS``. Unused labels are null."""
    label_exprs = []
    for label, columns in zip(_LABEL_COLUMNS, zip_longest(*DIMENSIONS.values())):
        choices = ", ".join(
            column if column in df.columns else "NULL" for column in columns
        )
        label_exprs.append(f"elt(dimension, {choices}) AS {label}")
    return df.withColumn("dimension", dimension_id).selectExpr(
        "dimension", *label_exprs
    )


def _extract_dimension_members(lines: DataFrame) -> DataFrame:
    """Return the distinct members of all dimensions and their line counts in a single scan."""
    members = _to_dimension_labels(lines, explode(lit(list(_DIMENSION_IDS.values()))))
    return members.groupBy("dimension", *_LABEL_COLUMNS).agg(count("*").alias("lines"))


def _select_dimension(name: str, members: DataFrame) -> DataFrame:
    """Filter members to one dimension and rename the label columns to its attribute names."""
    filtered = members.where(col("dimension") == _DIMENSION_IDS[name])
    return filtered.withColumnsRenamed(dict(zip(_LABEL_COLUMNS, DIMENSIONS[name])))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and then the deliveries into a star schema, and read all facts back."""
    star = StarSchema(Lake.create(spark, "star_schema_build"))
    star.load_history(read_clean(spark, data_dir))
    star.load_deliveries(read_input(spark, data_dir, "delivery_lines"), load_no=2)
    return star.read()
