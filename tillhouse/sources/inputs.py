"""Readers for the built-in queries' inputs, each a Parquet table in a data directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.cleaning import STANDARD_POLICY, CleaningPolicy, clean_lines

# Default as-of date for reports: the day after the historical data ends.
AS_OF = date(2026, 1, 1)


@dataclass(frozen=True)
class Snapshots:
    """Full daily snapshots of the raw order lines, identified by ``snapshot_date``."""

    lines: DataFrame
    dates: tuple[date, ...]

    @classmethod
    def of(cls, lines: DataFrame) -> "Snapshots":
        """Discover the snapshots in a DataFrame. There is at most one per calendar day."""
        date_rows = lines.select("snapshot_date").distinct().collect()
        return cls(
            lines, tuple(sorted(snapshot_date for (snapshot_date,) in date_rows))
        )

    @property
    def oldest(self) -> date | None:
        """The earliest snapshot date, or None if there are no snapshots."""
        return min(self.dates, default=None)

    @property
    def newest(self) -> date | None:
        """The latest snapshot date, or None if there are no snapshots."""
        return max(self.dates, default=None)

    def on(self, snapshot_date: date | None) -> DataFrame:
        """Return the rows of the snapshot for the given date."""
        return self.lines.where(col("snapshot_date") == lit(snapshot_date))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines from a data directory."""
    return read_input(spark, data_dir, "bronze_lines")


def read_clean(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = STANDARD_POLICY
) -> DataFrame:
    """Read the order lines from a data directory, cleaning them as part of the scan."""
    return clean_lines(read_bronze(spark, data_dir), policy)


def read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Read the daily snapshots from a data directory."""
    return Snapshots.of(read_input(spark, data_dir, "snapshot_lines"))
