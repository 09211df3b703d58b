"""Path-based Parquet tables with overwrite, idempotent append and partition-level rewrites.

Files use the headers that report users know (``Total Sales``); input and output DataFrames use
snake_case names (``total_sales``). A table supports one writer at a time. Existing rows are only
replaced through ``staging``, so a failed job never loses data that cannot be recomputed.
"""

from collections.abc import Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, substring_index, xxhash64
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.joins import (
    fits_broadcast,
    lookup,
    salted_join,
    split_by_bloom_filter,
)
from tillhouse.operators.partitioning import repartition_by_group
from tillhouse.schema import from_headers, header, to_headers
from tillhouse.sources import files
from tillhouse.sources.staging import (
    LayoutTransform,
    StagedWrite,
    partition_path,
    overwrite_partitions,
    overwrite_with_staging,
)
from tillhouse.sources.workspace import cached, materialize

TARGET_FILE_BYTES = 128 * 2**20


class LayoutError(RuntimeError):
    """Raised when a table's storage layout does not support the requested operation."""


class Table:
    """A Parquet table stored in a directory.

    The schema is either declared up front or taken from the last write through this instance. When
    it is known, reads skip schema inference, and a table that does not exist yet reads as empty.
    """

    partition_by: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table exists in storage or has a pending write."""
        return files.exists(self.spark, self.path) or self._pending() is not None

    def read(self) -> DataFrame:
        """Read the current rows, treating any pending staged write as complete."""
        if pending := self._pending():
            return from_headers(pending.outcome(self.spark))
        if self.schema is not None and not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        schema = self.stored_schema()
        return from_headers(
            self.spark.read.schema(schema).parquet(self.path).to(schema)
        )

    def current_path(self) -> str:
        """Return the directory that currently holds an unpartitioned table's data."""
        pending = self._pending()
        return pending.copy if pending else self.path

    def stored_schema(self) -> StructType:
        """Return the schema with stored headers. Columns added by appends may not be in all files."""
        if self.schema is not None:
            fields = [
                StructField(header(field.name), field.dataType) for field in self.schema
            ]
            return StructType(fields).toNullable()
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self.spark.read.parquet(self.current_path(), mergeSchema=True).schema

    def recover(self) -> None:
        """Complete any interrupted write. Call this before a read-modify-write."""
        if pending := self._pending():
            pending.finish(self.spark)

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the whole table, clearing any version marker."""
        self.recover()
        if files.exists(self.spark, self.path):
            overwrite_with_staging(to_headers(df), self.path, self._partition_headers())
        else:
            self._add_files(df)
        self.schema = df.schema
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append rows with schema evolution: ``df`` may add or omit columns."""
        self.recover()
        is_new = not files.exists(self.spark, self.path)
        self._add_files(df)
        if is_new:
            self.schema = df.schema
        elif self.schema is not None:
            new_fields = [
                field for field in df.schema if field.name not in self.schema.names
            ]
            self.schema = StructType(self.schema.fields + new_fields)
        return self

    def append_new(self, df: DataFrame, key: Sequence[str]) -> "Table":
        """Append one row per key not already in the table, so reruns write nothing."""
        if not self.exists():
            return self.append(self.unseen(df, key))
        new_keys = self._new_keys(df, key)
        return (
            self
            if new_keys.isEmpty()
            else self.append(_deduplicate_matching_rows(df, new_keys))
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per key not already in the table. Keys must be non-null.

        New keys are computed first from the key columns alone, so a few new rows can be selected
        from many old ones without a shuffle. Existing keys are filtered to the incoming range of
        the first key column: with increasing upload IDs, Parquet statistics skip historical data.
        """
        if not self.exists():
            return df.dropDuplicates(list(key))
        return _deduplicate_matching_rows(df, self._new_keys(df, key))

    def stamp(self, version: str) -> None:
        """Write a marker recording that the table is complete at the given data version."""
        files.touch(self.spark, self._stamp_path(version))

    def holds(self, version: str) -> bool:
        """Return whether the table has been marked with this version since its last overwrite."""
        return (
            files.exists(self.spark, self._stamp_path(version)) and not self._pending()
        )

    def _stamp_path(self, version: str) -> str:
        return f"{self.path}/_VERSION-{quote(version, safe='')}"

    def _new_keys(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        keys = df.select(*key)
        min_key, max_key = keys.agg(F.min(key[0]), F.max(key[0])).first()
        existing_keys = (
            Table(self.spark, self.path, keys.schema)
            .read()
            .to(keys.schema.toNullable())
        )
        keys_in_range = existing_keys.where(col(key[0]).between(min_key, max_key))
        return materialize(keys.distinct().join(keys_in_range, list(key), "anti"))

    def _pending(self) -> StagedWrite | None:
        return StagedWrite.pending(self.spark, self.path)

    def _partition_headers(self) -> list[str]:
        return [header(name) for name in self.partition_by]

    def _add_files(self, df: DataFrame) -> None:
        writer = to_headers(df).write.partitionBy(*self._partition_headers())
        writer.mode("append").parquet(self.path)


def _deduplicate_matching_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(df, keys, keys.columns, "semi").dropDuplicates(keys.columns)


class PartitionedTable(Table):
    """A table partitioned by calendar columns, which must be non-null integers.

    Updates rewrite only the affected partitions and leave all other files untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = tuple(partition_by)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition paths in ``df``. Calendar partitioning keeps the result small."""
        partitions_df = df.select(*self.partition_by).distinct().select(self._folder())
        return {partition for (partition,) in partitions_df.collect()}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others from the scan."""
        return self.read().where(self._folder().isin(sorted(partitions)))

    def partition(self, partition_dir: str) -> Table:
        """Return one partition as a table. Its version marker lasts until it is rewritten."""
        return Table(self.spark, f"{self.path}/{partition_dir}")

    def file_statistics(self) -> DataFrame:
        """Return file statistics per partition (``folder``) without opening any files.

        Includes the file count (``files``), total size (``bytes``), maximum file size (``largest``)
        and a ``signature`` that changes whenever a file is added or removed.
        """
        self._require_partitions()
        partition_ddl = ", ".join(f"{name} int" for name in self.partition_by)
        listing = self.spark.createDataFrame(
            [], f"{partition_ddl}, path string, length long"
        ).limit(0)
        if self.exists():
            listing = (
                self.spark.read.format("binaryFile").load(self.path).to(listing.schema)
            )
        name_hash = xxhash64(substring_index("path", "/", -1)).cast("decimal(20, 0)")
        return listing.groupBy(*self.partition_by, self._folder().alias("folder")).agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("length").alias("largest"),
            F.sum(name_hash).cast("string").alias("signature"),
        )

    def overwrite(self, df: DataFrame) -> "PartitionedTable":
        return super().overwrite(self._arranged(df))

    def append(self, df: DataFrame) -> "PartitionedTable":
        return self.append_as_dealt(self._arranged(df))

    def append_as_dealt(self, df: DataFrame) -> "PartitionedTable":
        """Append without a shuffle: each task writes one file per table partition in its data."""
        self._require_partitions()
        return super().append(df)

    def replace_partitions(
        self,
        df: DataFrame,
        stale_partitions: Collection[str] = (),
        *,
        staged: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other ``stale_partitions``.

        With ``staged=False``, rows are written only once, but a failure may lose those partitions.
        Use it for derived tables that track completed partitions with version markers.
        """
        df = self._arranged(df)
        if staged:
            self._replace(df, stale_partitions)
            return
        self._require_partitions()
        self.recover()
        overwrite_partitions(
            to_headers(df), self.path, self._partition_headers(), stale_partitions
        )
        self.schema = df.schema

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the partitions matching ``condition`` with the matching rows of ``df``."""
        self.recover()
        self.schema = df.schema
        stale_partitions = self.partitions_of(self.read().where(condition))
        self.replace_partitions(df.where(condition), stale_partitions)

    def upsert(
        self, df: DataFrame, key: Sequence[str], replaced_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows for the affected keys.

        ``replaced_keys`` must have one row per key; keys with no rows in ``df`` are deleted. It may
        be omitted if ``df`` itself has one row per key. Existing rows with a null key are retained,
        and the operation is idempotent. If the keys are small enough to broadcast, retained rows
        are copied without a shuffle. Otherwise, only rows ruled out by a Bloom filter on the keys
        skip the shuffle.
        """
        if not self.exists():
            self.overwrite(df)
            return
        self.recover()
        self.schema = df.schema
        key = list(key)
        with cached(df):
            keys = (df if replaced_keys is None else replaced_keys).select(key)
            existing_keys = self.read().select(*key, *self.partition_by)
            incoming_keys = df.select(existing_keys.columns)
            if fits_broadcast(keys):
                keys = broadcast(keys)
                affected_partitions = self.partitions_of(
                    incoming_keys.union(existing_keys.join(keys, key, "semi"))
                )
                retained_df = self.read_partitions(affected_partitions).join(
                    keys, key, "anti"
                )
                merged_df = self._arranged(df).unionByName(retained_df)
            else:
                unmatched_df, candidate_df = split_by_bloom_filter(
                    self.read(), keys, key
                )
                matched_keys = (
                    candidate_df.select(existing_keys.columns)
                    .distinct()
                    .join(keys, key, "semi")
                )
                affected_partitions = self.partitions_of(
                    incoming_keys.union(matched_keys)
                )
                is_affected = self._folder().isin(sorted(affected_partitions))
                retained_df = salted_join(
                    candidate_df.where(is_affected), keys, key, "anti"
                )
                merged_df = self._arranged(df.unionByName(retained_df)).unionByName(
                    unmatched_df.where(is_affected)
                )
            if affected_partitions:
                self._replace(merged_df, affected_partitions)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
        """Compact partitions that have more files than their size requires; return their paths.

        Partitions with a file over twice the target size are also rewritten. Others are untouched.
        """
        self.recover()
        target_files = ceil(col("bytes") / target_bytes)
        needs_compaction = (col("files") > target_files) | (
            col("largest") > 2 * target_bytes
        )
        file_counts = dict(
            self.file_statistics()
            .where(needs_compaction)
            .select("folder", target_files)
            .collect()
        )

        def repartition_for_compaction(staged: DataFrame) -> DataFrame:
            position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
            return repartition_by_group(
                staged, self._folder(), file_counts, position_hash
            )

        if file_counts:
            self._replace(
                self.read_partitions(file_counts),
                file_counts,
                repartition_for_compaction,
            )
        return set(file_counts)

    def _replace(
        self,
        df: DataFrame,
        stale_partitions: Collection[str],
        arrange: LayoutTransform | None = None,
    ) -> None:
        self._require_partitions()
        self.recover()
        overwrite_with_staging(
            to_headers(df),
            self.path,
            self._partition_headers(),
            stale_partitions,
            arrange,
        )
        self.schema = df.schema

    def _require_partitions(self) -> None:
        if files.has_data_files(self.spark, self.path):
            raise LayoutError(
                f"{self.path} is not stored by {' and '.join(self.partition_by)}"
            )

    def _folder(self) -> Column:
        return partition_path(self._partition_headers())

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return df.hint("rebalance", *self.partition_by)
