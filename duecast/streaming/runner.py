"""Run streaming jobs from directories of Parquet files or by replaying stored tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duecast.functions.sql import quoted
from duecast.sources.lake import Lake
from duecast.sources.scratch import temporary_folder
from duecast.sources.warehouse import DatePartitionedTable, Warehouse

MIN_ROWS_PER_FILE = 20_000
BATCHES_PER_COMPACTION = 50


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches from one or more feeds to warehouse tables."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    # Required columns for each input feed.
    feeds: Mapping[str, tuple[str, ...]]

    # Tables that every batch appends to. They are compacted periodically.
    logs: Sequence[DatePartitionedTable] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, **feeds: DataFrame) -> DataFrame:
        """Transform the feeds into a single stream whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def start(
        self, feeds: Mapping[str, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Resume from the last checkpoint. Without a trigger interval, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                self.update(batch_df, batch_id)
            finally:
                batch_df.unpersist()
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in self.logs:
                    table.compact()

        writer = (
            self.prepare(**feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.warehouse.folder("streams", self.name)
        ).start()


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _replay_as_stream(rows: DataFrame, folder: str, batches: int) -> DataFrame:
    """Write `rows` to files in their stored order and stream them back in at least `batches` micro-batches."""
    spark = rows.sparkSession
    rows_per_batch = math.ceil(rows.count() / batches)
    tasks_per_batch = min(
        rows_per_batch // MIN_ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    rows.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / tasks_per_batch)
    ).parquet(folder)
    n_files = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    files_per_batch = (
        math.ceil(n_files / batches)
        if n_files > batches**2
        else max(n_files // batches, 1)
    )
    return read_file_stream(spark, folder, rows.schema, files_per_batch)


def replay(job: StreamJob, lake: Lake, batches: int = 3) -> DataFrame:
    """Replay stored tables through a new job in several micro-batches to simulate incremental arrival."""
    with temporary_folder(lake.spark, "replay") as landing_dir:
        feeds = {
            name: _replay_as_stream(
                lake[name].selectExpr(*map(quoted, columns)),
                f"{landing_dir}/{name}",
                batches,
            )
            for name, columns in job.feeds.items()
        }
        job.start(feeds).awaitTermination()
    return job.result()
