"""Landing directories for uploads, and replay of historical tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import (
    CORRECTION_LINE_KEY,
    CORRECTION_SCHEMA,
    DELIVERY_LINE_KEY,
    DELIVERY_SCHEMA,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.streaming.running import await_streams

MAX_BYTES_PER_BATCH = 16 * 2**30

# A replay's row count is known up front and determines the number of state partitions.
ROWS_PER_STATE_PARTITION = 2_000_000
MIN_STATE_PARTITIONS = 4

# Skew threshold: a replay distributes duplicates across tasks if any line key exceeds this count.
COPIES_PER_TASK = 1_000_000

StreamJob = Callable[[DataFrame, Lake], Sequence[StreamingQuery]]


@dataclass(frozen=True)
class Inbox:
    """A landing directory in the lake that receives one type of upload as Parquet files."""

    name: str
    schema: str
    time_column: str
    line_key: tuple[str, ...]

    def folder(self, lake: Lake) -> str:
        """Return the path of the landing directory."""
        return f"{lake.base}/inbox/{self.name}"

    def read(
        self, lake: Lake, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the inbox as a stream, processing any backlog in size-limited micro-batches."""
        reader = lake.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            self.folder(lake)
        )

    def receive(self, lake: Lake, df: DataFrame) -> None:
        """Append rows to the inbox as new files."""
        df.write.mode("append").parquet(self.folder(lake))


DELIVERIES = Inbox("delivery_lines", DELIVERY_SCHEMA, "received_at", DELIVERY_LINE_KEY)
CORRECTIONS = Inbox(
    "correction_lines", CORRECTION_SCHEMA, "issued_at", CORRECTION_LINE_KEY
)


def replay(spark: SparkSession, data_dir: str, inbox: Inbox, job: StreamJob) -> Lake:
    """Replay a historical table through a streaming job in a new lake, restarting halfway.

    The job processes the first half of the time range and stops. It then resumes from its
    checkpoint to process the second half.
    """
    source_df = read_input(spark, data_dir, inbox.name)
    event_time = unix_seconds(inbox.time_column)
    midpoint, row_count = source_df.agg(
        (F.min(event_time) + F.max(event_time)) / 2, count("*")
    ).first()
    num_partitions = max(MIN_STATE_PARTITIONS, row_count // ROWS_PER_STATE_PARTITION)
    hot_keys = (
        source_df.groupBy(*inbox.line_key).count().where(col("count") > COPIES_PER_TASK)
    )
    is_skewed = row_count > COPIES_PER_TASK and not hot_keys.isEmpty()
    lake = Lake.create(
        spark, job.__name__, state_partitions=num_partitions, spread_copies=is_skewed
    )
    for time_filter in (event_time <= lit(midpoint), event_time > lit(midpoint)):
        inbox.receive(lake, source_df.where(time_filter))
        await_streams(job(inbox.read(lake), lake))
    return lake
