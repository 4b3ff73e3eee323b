"""Base classes for streaming jobs, with checkpoint and output handling, and a backfill helper."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledger_audit.sources.published import KeyedTable
from ledger_audit.workspace import make_unique_path, get_shuffle_partitions

_BATCH_BYTES_PER_CORE = 256 << 20
_ROWS_PER_STATE_PARTITION = 500_000

# State grows with the ledger, so keep it on disk rather than on the heap and checkpoint only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query retains the config it was started with."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming job that checkpoints to ``{folder}/progress`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.output = f"{folder}/output"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="5 minutes"``; defaults to ``availableNow``.

        ``partitions`` sets the number of state partitions, which cannot change after the first run.
        """
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            partitions or get_shuffle_partitions(self.spark)
        )
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _temporary_conf(self.spark, settings):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()


class LiveTable(StreamJob):
    """A streaming aggregation whose changed rows are upserted into an output table after each micro-batch.

    Rows hold full aggregate values rather than deltas, so replaying a batch after a failure is idempotent.
    """

    key: tuple[str, ...]

    @abstractmethod
    def aggregate(self, *streams: DataFrame) -> DataFrame:
        """Aggregate the streams to one row per ``key``."""

    def withdrawn(self) -> Column | None:
        """Return the condition, if any, under which a changed row is deleted instead of upserted."""
        return None

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            KeyedTable(batch_df.sparkSession, self.output, self.key).upsert(
                batch_df, self.withdrawn()
            )

        return (
            self.aggregate(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return KeyedTable(self.spark, self.output, self.key).read()


def backfill(
    job: StreamJob, tables: Sequence[tuple[DataFrame, str]], stages: int = 3
) -> DataFrame:
    """Replay static tables through a new job in arrival order and return its result.

    Each table is paired with the name of its arrival timestamp column. The overall time range is split into
    ``stages`` intervals. The job processes one interval and stops, so each later one resumes from the checkpoint.
    """
    spark = job.spark
    arrivals_df = reduce(
        DataFrame.union,
        (df.select(F.unix_micros(time_col).alias("at")) for df, time_col in tables),
    )
    earliest, latest, row_count = (
        stat or 0
        for stat in arrivals_df.agg(F.min("at"), F.max("at"), F.count("*")).first()
    )
    cores = spark.sparkContext.defaultParallelism
    partitions = min(
        get_shuffle_partitions(spark),
        max(cores, row_count // _ROWS_PER_STATE_PARTITION),
    )
    bounds = [
        F.timestamp_micros(F.lit(earliest + (latest + 1 - earliest) * n // stages))
        for n in range(stages + 1)
    ]
    input_dirs = [make_unique_path(spark, "inbox") for _ in tables]
    for start, end in pairwise(bounds):
        streams = []
        for (df, time_col), input_dir in zip(tables, input_dirs):
            df.filter((F.col(time_col) >= start) & (F.col(time_col) < end)).write.mode(
                "append"
            ).parquet(input_dir)
            reader = spark.readStream.schema(df.schema).option(
                "maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE
            )
            streams.append(reader.parquet(input_dir))
        job.catch_up(*streams, partitions=partitions)
    return job.result()
