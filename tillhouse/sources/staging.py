"""Crash-safe table overwrites using a staging directory and a manifest.

The new rows are first written in full to a staging directory, leaving the table untouched. A
manifest is then committed atomically, and only after that does Spark overwrite the table from the
staged copy. While the manifest exists, readers use the staged copy and any writer can retry the
overwrite, so a failure at any point loses no data.

For partition overwrites, only each partition's smaller files need to be rewritten. A marker file
then records that the overwrite is complete, and the large files are moved into place unchanged.
Once the marker exists, the table's contents are its own files plus the staged files not yet moved.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from tillhouse.sources import files

LayoutTransform = Callable[[DataFrame], DataFrame]

# Spark ignores names with a leading underscore when reading their parent directory.
_STAGING_DIR = "_staged"
_OVERWRITTEN = "_OVERWRITTEN"

# Staged files below this size are cheap to rewrite, which also compacts them.
MIN_MOVED_BYTES = 2**18


def partition_path(partition_by: Sequence[str]) -> Column:
    """Return each row's partition path, relative to the table root."""
    return concat_ws("/", *(concat_ws("=", lit(name), name) for name in partition_by))


@dataclass(frozen=True)
class StagedWrite:
    """Manifest of a fully staged ``copy`` that replaces a ``table`` or some of its partitions.

    ``filled`` lists the partitions that receive rows, or is None for a full overwrite. ``emptied``
    lists the partitions to truncate. ``moved`` lists the files to move rather than rewrite.
    """

    table: str
    copy: str
    schema: dict
    partition_by: list[str]
    filled: list[str] | None
    emptied: list[str]
    moved: list[str] = field(default_factory=list)

    @classmethod
    def pending(cls, spark: SparkSession, table: str) -> "StagedWrite | None":
        """Load a table's unfinished write from its manifest, or return None if there is none."""
        manifest_path = _manifest_path(table)
        if not files.exists(spark, manifest_path):
            return None
        return cls(**json.loads(files.read_text(spark, manifest_path)))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the staged rows. Only valid before any file has been moved."""
        return self._read(spark, self.copy)

    def outcome(self, spark: SparkSession) -> DataFrame:
        """Return the table's contents as they will be once the write completes."""
        if self._is_overwritten(spark):
            table_df = self._read(spark, self.table)
            unmoved = self._waiting(spark)
            return (
                table_df.union(self._read(spark, self.copy, unmoved))
                if unmoved
                else table_df
            )
        if self.filled is None or not files.exists(spark, self.table):
            return self.rows(spark)
        is_replaced = partition_path(self.partition_by).isin(self.filled + self.emptied)
        return self._read(spark, self.table).where(~is_replaced).union(self.rows(spark))

    def finish(
        self, spark: SparkSession, arrange: LayoutTransform | None = None
    ) -> None:
        """Overwrite the table from staging, without a shuffle unless ``arrange`` repartitions."""
        if not self._is_overwritten(spark):
            self._overwrite(spark, arrange)
        if self.moved:
            files.touch(spark, f"{self.copy}/{_OVERWRITTEN}")
            for name in self._waiting(spark):
                files.rename(spark, f"{self.copy}/{name}", f"{self.table}/{name}")
            spark.catalog.refreshByPath(self.table)
        files.rename(spark, _manifest_path(self.table), f"{self.copy}/_FINISHED")

    def _overwrite(self, spark: SparkSession, arrange: LayoutTransform | None) -> None:
        small_files = (
            files.data_file_sizes(spark, self.copy).keys() - self.moved
            if self.moved
            else ()
        )
        df = self._read(spark, self.copy, small_files)
        writer = (arrange(df) if arrange else df).write.partitionBy(*self.partition_by)
        overwrite_mode = "static" if self.filled is None else "dynamic"
        writer.option("partitionOverwriteMode", overwrite_mode).mode(
            "overwrite"
        ).parquet(self.table)
        for partition in self.emptied:
            empty_df = df.drop(*self.partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(f"{self.table}/{partition}")

    def _is_overwritten(self, spark: SparkSession) -> bool:
        return files.exists(spark, f"{self.copy}/{_OVERWRITTEN}")

    def _waiting(self, spark: SparkSession) -> list[str]:
        return [
            name
            for name in self.moved
            if not files.exists(spark, f"{self.table}/{name}")
        ]

    def _read(
        self, spark: SparkSession, path: str, only: Collection[str] = ()
    ) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        paths = [f"{path}/{name}" for name in sorted(only)] or [path]
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*paths)
            .to(schema)
        )


def overwrite_with_staging(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    stale_partitions: Collection[str] | None = None,
    arrange: LayoutTransform | None = None,
) -> None:
    """Overwrite a table with ``rows``, which may be derived from the table itself.

    The table must have no pending write. If ``stale_partitions`` is given, only those partitions
    and the ones present in ``rows`` are replaced.
    """
    spark = rows.sparkSession
    parent, _, name = table.rpartition("/")
    staging_dir = f"{parent or '.'}/{_STAGING_DIR}/{uuid.uuid4().hex}"
    staged_path = f"{staging_dir}/{name}"
    delete_staging_dir = files.make_folder(spark, staging_dir)
    try:
        rows.write.partitionBy(*partition_by).mode("append").parquet(staged_path)
    except BaseException:
        delete_staging_dir()
        raise

    sizes = (
        {} if stale_partitions is None else files.data_file_sizes(spark, staged_path)
    )
    to_overwrite = (
        None if stale_partitions is None else sorted(set(map(dirname, sizes)))
    )
    to_move = [] if arrange else _select_files_to_move(sizes)
    to_truncate = sorted(set(stale_partitions or ()).difference(to_overwrite or ()))
    schema = rows.schema.toNullable().jsonValue()
    staged = StagedWrite(
        table,
        staged_path,
        schema,
        list(partition_by),
        to_overwrite,
        to_truncate,
        to_move,
    )
    files.write_text(spark, f"{staged_path}/_RECORD", json.dumps(asdict(staged)))
    files.rename(spark, f"{staged_path}/_RECORD", _manifest_path(table))
    staged.finish(spark, arrange)
    delete_staging_dir()


def overwrite_partitions(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    stale_partitions: Collection[str],
) -> None:
    """Overwrite ``stale_partitions`` and the partitions present in ``rows``, without staging.

    A failure may lose any of those partitions, so the caller must be able to recompute them.
    """
    spark = rows.sparkSession
    old_files = (
        files.data_file_sizes(spark, table) if files.exists(spark, table) else {}
    )
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(table)
    written_partitions = map(
        dirname, files.data_file_sizes(spark, table).keys() - old_files
    )
    for partition in set(stale_partitions).difference(written_partitions):
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
            f"{table}/{partition}"
        )


def _select_files_to_move(sizes: Mapping[str, int]) -> list[str]:
    # Dynamic overwrite only replaces partitions it writes to, so rewrite the smallest file of each.
    smallest_files = {
        dirname(name): name for name in sorted(sizes, key=sizes.get, reverse=True)
    }
    large_files = (name for name, size in sizes.items() if size >= MIN_MOVED_BYTES)
    return sorted(name for name in large_files if name != smallest_files[dirname(name)])


def _manifest_path(table: str) -> str:
    parent, _, name = table.rpartition("/")
    return f"{parent or '.'}/{_STAGING_DIR}/{name}.json"
