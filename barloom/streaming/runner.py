"""Read a landing directory as a stream and use it to update a live table.

Streaming DataFrames do not support row-based windows, so ``foreachBatch`` applies the batch operators to a live table's
state, which is held in its output files or in Spark's state store. There are no watermarks because late data is always
accepted. Spark replays an uncommitted batch on restart, so every ``apply`` must be idempotent.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.scratch import materialize, scratch_path, scratch_scope
from barloom.sources.tables import SCHEMAS

ROWS_PER_REPLAYED_FILE = 100_000


class LiveTable(ABC):
    """A table stored under ``out`` and updated after every micro-batch of its ``source`` table."""

    source = "bar_feed"

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = spark
        self.out = out
        self.checkpoint = f"{out}/checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add the streaming transformations that run before ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the persisted state."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint and run every ``trigger_interval`` (e.g. '1 hour'), or until caught up if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once_evaluated)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _apply_once_evaluated(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch so its stateful operators run only once, then apply it in the AQE-enabled session."""
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), batch_id)


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of the input ``table``."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**rate_limit_options)
        .parquet(path)
    )


def replay_as_stream(
    df: DataFrame, table: str, sequence_col: str, n_batches: int = 3
) -> DataFrame:
    """Replay all rows of a logged table unchanged, batched by equal ranges of the integer ``sequence_col``."""
    spark = df.sparkSession
    landing_dir = scratch_path(df.sparkSession, "landing")
    min_seq, max_seq, n_rows = df.agg(
        F.min(sequence_col), F.max(sequence_col), count("*")
    ).first()
    files_per_batch = max(1, math.ceil(n_rows / n_batches / ROWS_PER_REPLAYED_FILE))
    bounds = (
        [
            min_seq + (max_seq + 1 - min_seq) * i // n_batches
            for i in range(n_batches + 1)
        ]
        if n_rows
        else [0, 0]
    )
    for start, end in zip(bounds, bounds[1:]):
        df.filter(col(sequence_col).between(start, end - 1)).repartition(
            files_per_batch
        ).write.mode("append").parquet(landing_dir)
    return read_landing_stream(spark, landing_dir, table, files_per_batch)
