"""Directory layout of the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from tillhouse.schema import from_headers
from tillhouse.sources.tables import PartitionedTable, Table
from tillhouse.sources.workspace import new_scratch_path

SILVER_LINES = "ventas_limpias"


class Lake:
    """A data lake rooted at a base directory.

    ``bronze`` holds the CSV exports, ``silver`` and ``gold`` one Parquet directory per table,
    ``reports`` and ``docs`` the dashboard data, and ``state`` the state that incremental and
    streaming jobs persist between runs.

    ``state_partitions`` sets the number of state store partitions for a new stream and defaults to
    the session's shuffle partition count. ``spread_copies`` enables skew handling for uploads with
    more duplicates of one line than a single task should read. Neither can be changed for an
    existing stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        state_partitions: int | None = None,
        spread_copies: bool = False,
    ):
        self.spark = spark
        self.base = str(base_path).rstrip("/")
        self.state_partitions = state_partitions
        self.spread_copies = spread_copies
        self._tables: dict[str, Table] = {}

    @classmethod
    def create(cls, spark: SparkSession, prefix: str, **options) -> "Lake":
        """Create an empty lake at a unique path in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, prefix), **options)

    @classmethod
    def holding(cls, table: Table) -> "Lake":
        """Return the lake that contains the given table."""
        return cls(table.spark, table.path.rsplit("/", 2)[0])

    @property
    def bronze_folder(self) -> str:
        """The directory containing the CSV exports."""
        return f"{self.base}/bronze"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's offsets and state."""
        return f"{self.base}/state/checkpoints/{stream_name}"

    def table(
        self,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ) -> Table:
        """Return a table by layer and name. Instances are cached and retain their schema."""
        path = f"{self.base}/{layer}/{name}.parquet"
        if partition_by and not isinstance(self._tables.get(path), PartitionedTable):
            self._tables[path] = PartitionedTable(
                self.spark, path, partition_by, schema
            )
        elif path not in self._tables:
            self._tables[path] = Table(self.spark, path, schema)
        return self._tables[path]

    def silver(self, name: str = SILVER_LINES, **options) -> Table:
        """Return a silver table, by default the cleaned order lines."""
        return self.table("silver", name, **options)

    def gold(self, name: str, **options) -> Table:
        """Return a gold table."""
        return self.table("gold", name, **options)

    def state(self, name: str, **options) -> Table:
        """Return a state table, which tracks a job's progress between runs."""
        return self.table("state", name, **options)

    def read_together(self, layer: str, names: Sequence[str]) -> DataFrame:
        """Read several unpartitioned tables in one scan, tagging each row with ``table_name``.

        The schemas are merged; columns missing from a row's source table are null.
        """
        tables = [self.table(layer, name) for name in names]
        fields = {
            field.name: field for table in tables for field in table.stored_schema()
        }
        reader = self.spark.read.schema(StructType(list(fields.values())))
        relative_path = substring_index("_metadata.file_path", "/", -2)
        table_name = substring_index(relative_path, ".parquet/", 1).alias("table_name")
        df = reader.parquet(*(table.current_path() for table in tables))
        return from_headers(df.select(table_name, "*"))
