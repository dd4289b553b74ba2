"""Shared runtime for streaming jobs: query startup and stream deduplication."""

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import set_conf_defaults

# State grows with every distinct line seen, so keep it on disk in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the result.

    The result and the checkpoint are stored under ``location``. A job created with the same
    location resumes from that checkpoint.
    """

    location: str
    changes: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self.store_batch)
        )
        with _use_state_store_defaults(self.changes.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp,
    which Spark stores in the checkpoint and reuses when it replays that batch.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextlib.contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs so that a query copies them at startup."""
    applied_keys = set_conf_defaults(spark, _STATE_STORE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
