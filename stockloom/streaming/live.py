"""Base class for streaming jobs with a file source, a stateful aggregation and a table sink."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.sources.bucketed import BucketedTable
from stockloom.sources.schemas import StagingTable
from stockloom.sources.staging import read_staged, stream_staged

StagingReader = Callable[[StagingTable], DataFrame]

# Maximum number of files read per table in one micro-batch.
FILES_PER_INCREMENT = 1000
# Partition column of the streaming output tables.
INCREMENT_COLUMN = "increment"

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = Lock()


class LiveTable(ABC):
    """A persisted table that is updated incrementally as files arrive in a staging area.

    `state_dir` holds the stream's checkpoint and all tables. A new instance using the same
    directory resumes from that checkpoint.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark = spark
        self._checkpoint = f"{state_dir}/checkpoint"

    @abstractmethod
    def winners(self, read_table: StagingReader) -> DataFrame:
        """Aggregate the staging tables loaded by `read_table` to one row per key."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the `winners` rows updated by a micro-batch. The call is replayed after a failure.

        `batch_df` must be evaluated exactly once, because evaluating it commits the state.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self,
        staging_dir: str,
        files_per_increment: int = FILES_PER_INCREMENT,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from the staging area.

        `every` is the trigger interval, such as "1 minute". If omitted, the query processes all
        available files and stops.
        """
        latest_records = self.winners(
            lambda table: stream_staged(
                self._spark, staging_dir, table, files_per_increment
            )
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _default_to_rocksdb_state_store(self._spark):
            return (
                latest_records.writeStream.outputMode("update")
                .foreachBatch(self.apply)
                .option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, staging_dir: str, files_per_increment: int = FILES_PER_INCREMENT
    ) -> DataFrame:
        """Process all new files and return the updated table."""
        query = self.start(staging_dir, files_per_increment)
        query.awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No files have arrived yet, so create the tables from an empty batch.
            staged = self.winners(
                lambda table: read_staged(self._spark, staging_dir, table)
            )
            self.apply(staged.filter("false"), -1)
            return self.read()


def write_increment(table: BucketedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently. If a failed attempt already wrote it, only evaluate it."""
    if batch_id == table.version:
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_id, batch_df)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for new streams, unless the session configures a provider.

    Spark's default provider keeps all keys on the heap and reloads them on every restart. A stream
    copies the configuration at startup, and one with a checkpoint keeps its original provider.
    """
    with _STREAM_START_LOCK:
        if spark.conf.get(STATE_STORE_CONFIG_KEY, None):
            yield
            return
        spark.conf.set(STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_CONFIG_KEY)
