"""Helpers for starting and awaiting streaming queries and publishing their aggregates.

Uploads can be delayed or resent indefinitely, so these queries set no watermark, which would drop
late data. State therefore grows with the number of lines seen and is stored off-heap in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, spark_partition_id, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schema import to_headers
from tillhouse.sources import files
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import LayoutError, Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()

Transform = Callable[[DataFrame], DataFrame]


@contextmanager
def _session_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``overrides`` to the session config, and ``defaults`` for unset keys."""
    with _settings_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        try:
            for key, original_value in original_conf.items():
                spark.conf.set(
                    key, overrides.get(key) or original_value or defaults[key]
                )
            yield
        finally:
            for key, original_value in original_conf.items():
                if original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def first_arrivals(lines: DataFrame, key: Sequence[str], lake: Lake) -> DataFrame:
    """Deduplicate a stream on ``key``, keeping the first line to arrive.

    Spark does no map-side combine before this shuffle, so all duplicates of a line go to one task.
    With ``lake.spread_copies``, lines are first deduplicated by key and input partition, spreading
    hot keys across tasks. This costs a second shuffle and a second state store.
    """
    if lake.spread_copies:
        salted_lines = lines.withColumn("_partition", spark_partition_id())
        lines = salted_lines.dropDuplicates([*key, "_partition"]).drop("_partition")
    return lines.dropDuplicates(list(key))


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint in the lake.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available data and terminates. A new query uses
    ``lake.state_partitions``, if set, as its state partition count.
    """
    _ensure_checkpoint_layout(lake, name)
    partition_conf = (
        {_SHUFFLE_PARTITIONS_KEY: str(lake.state_partitions)}
        if lake.state_partitions
        else {}
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _session_settings(lake.spark, _STATE_SETTINGS, partition_conf):
        return writer.trigger(**trigger).start(
            checkpointLocation=lake.checkpoint_folder(name)
        )


def _ensure_checkpoint_layout(lake: Lake, name: str) -> None:
    """Record ``spread_copies`` for a new query, and raise if the setting differs on resume."""
    checkpoint_dir = lake.checkpoint_folder(name)
    marker_path = f"{checkpoint_dir}/_SPREADS_COPIES"
    if lake.spread_copies and not files.exists(lake.spark, checkpoint_dir):
        files.touch(lake.spark, marker_path)
    elif lake.spread_copies != files.exists(lake.spark, marker_path):
        raise LayoutError(
            f"The stream {name} began with spread_copies={not lake.spread_copies}"
        )


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def make_append_writer(rows: DataFrame, table: Table) -> DataStreamWriter:
    """Build an exactly-once append writer. Its metadata log excludes files from failed batches."""
    if table.exists() and not files.exists(
        table.spark, f"{table.path}/_spark_metadata"
    ):
        raise LayoutError(
            f"A stream would hide the rows that a batch job stored in {table.path}"
        )
    return to_headers(rows).writeStream.format("parquet").option("path", table.path)


def make_publish_writer(
    aggregates: DataFrame,
    lake: Lake,
    name: str,
    merge: Transform,
    format_output: Transform | None = None,
) -> DataStreamWriter:
    """Build an update-mode writer that publishes aggregates using ``make_batch_publisher``."""
    publish_batch = make_batch_publisher(lake, name, merge, format_output)
    return aggregates.writeStream.outputMode("update").foreachBatch(publish_batch)


def make_batch_publisher(
    lake: Lake, name: str, merge: Transform, format_output: Transform | None = None
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` callback that merges batch aggregates into a small gold table.

    ``merge`` receives the union of the batch's aggregates and the previous merged snapshot,
    distinguished by ``is_fresh``. ``format_output``, if given, converts the new snapshot into gold
    table rows. Snapshots alternate between two directories, so a batch never overwrites its own
    input and can be retried after a failure at any point.
    """

    def get_snapshot_table(batch_id: int) -> Table:
        return lake.state(f"{name}_{'odd' if batch_id % 2 else 'even'}")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.withColumn("is_fresh", lit(True))
        if batch_id > 0:
            previous_snapshot = (
                get_snapshot_table(batch_id - 1)
                .read()
                .withColumn("is_fresh", lit(False))
            )
            rows = rows.union(previous_snapshot.select(rows.columns))
        snapshot = get_snapshot_table(batch_id).overwrite(merge(rows)).read()
        lake.gold(name).overwrite(
            format_output(snapshot) if format_output else snapshot
        )

    return publish_batch


def freshest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert by ``key``, preferring the row marked ``is_fresh`` over the previous one."""
    value_columns = [name for name in rows.columns if name not in (*key, "is_fresh")]
    latest = max_by(struct(*value_columns), "is_fresh").alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*")
