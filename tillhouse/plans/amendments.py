"""Corrections and anonymisations applied to silver that subsequent loads must preserve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    min_by,
    sha2,
    struct,
    when,
)

from tillhouse.operators.cleaning import CleaningPolicy, clean_lines
from tillhouse.operators.joins import lookup
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.workspace import materialize

VERSION_KEY = ("order_id", "issued_at", "correction_id")

# Columns other than the customer name that may identify a person.
_PII_COLUMNS = ("customer_age", "notes")


def name_digest() -> Column:
    """Return the SHA-256 hash of the customer name, used as the alias table's lookup key."""
    return sha2("customer_name", 256)


def get_latest_versions(corrections: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each order's latest ``VERSION_KEY``, with the maximum ``extra_cols`` in that version."""
    latest = F.max(struct(*VERSION_KEY[1:], *extra_cols)).alias("newest")
    return corrections.groupBy("order_id").agg(latest).select("order_id", "newest.*")


class Amendments:
    """State tables in the lake that every writer of a silver table must check.

    ``journal`` holds every applied correction line. ``aliases`` maps each anonymised customer's
    name hash to an alias and a cutoff date; the alias applies to lines before that date.
    """

    def __init__(self, silver: Table):
        lake = Lake.holding(silver)
        self.journal = lake.state("correction_journal")
        self.aliases = lake.state(
            "aliases", schema="name_digest string, alias string, until date"
        )

    def applied_to(self, lines_df: DataFrame, policy: CleaningPolicy) -> DataFrame:
        """Reapply the recorded corrections and aliases to reloaded clean lines."""
        if self.journal.exists():
            versions_df = self.journal.read()
            latest_df = lookup(
                versions_df,
                materialize(get_latest_versions(versions_df)),
                VERSION_KEY,
                "semi",
            )
            corrected_df = clean_lines(latest_df, policy).to(
                lines_df.schema.toNullable()
            )
            lines_df = self.without_corrected_orders(lines_df).union(corrected_df)
        return self.anonymised(lines_df)

    def without_corrected_orders(self, lines_df: DataFrame) -> DataFrame:
        """Filter out the lines of orders that have been corrected.

        A correction contains all lines of its order. Appending late-arriving or redelivered
        original lines afterwards would undo it.
        """
        if not self.journal.exists():
            return lines_df
        corrected_ids_df = materialize(
            self.journal.read().select("order_id").distinct()
        )
        return lookup(lines_df, corrected_ids_df, ["order_id"], "anti").to(
            lines_df.schema
        )

    def anonymised(self, lines_df: DataFrame) -> DataFrame:
        """Replace names with their recorded aliases and null the other PII on those lines."""
        if not self.aliases.exists():
            return lines_df
        has_no_alias = isnull("_alias")
        masked_pii = {
            name: when(has_no_alias, col(name))
            for name in _PII_COLUMNS
            if name in lines_df.columns
        }
        replacements = masked_pii | {
            "customer_name": coalesce("_alias", "customer_name")
        }
        return (
            self._with_alias(lines_df)
            .withColumns(replacements)
            .to(lines_df.schema.toNullable())
        )

    def still_named(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that ``anonymised`` would change."""
        return (
            self._with_alias(lines_df).where("_alias IS NOT NULL").to(lines_df.schema)
        )

    def _with_alias(self, lines_df: DataFrame) -> DataFrame:
        aliases_df = (
            self.aliases.read()
            .groupBy(col("name_digest").alias("_digest"))
            .agg(
                min_by("alias", "until").alias("_alias"), F.max("until").alias("_until")
            )
        )
        joined_df = lookup(
            lines_df.withColumn("_digest", name_digest()),
            aliases_df,
            ["_digest"],
            "left",
        )
        return joined_df.withColumn(
            "_alias", expr("if(order_date < _until, _alias, NULL)")
        )
