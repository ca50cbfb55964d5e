"""Ingesting topic messages into the event log with Structured Streaming.

Each micro-batch is decoded with the fixed topic schemas and written by
``foreachBatch`` into partitions named by the batch id, with dynamic
partition overwrite.  A batch replayed after a failure therefore replaces
its own output instead of adding to it, and the checkpoint makes a restart
resume after the last committed batch: no message is lost or written twice.
Messages that cannot be used go to a partition of their own in the same write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventwide import schema as S
from eventwide.sources.messages import log_rows, sorted_messages, unusable_rows
from eventwide.streaming.compaction import BATCH, QUERY, read_compacted


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that hands over this micro-batch."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("this writer works within a streaming query only")
    return found


def read_event_stream(spark: SparkSession, brokers: str, level: str = "process",
                      options: dict | None = None) -> DataFrame:
    """Subscribe to the engine's topics from the earliest offset; yields (topic, value, offsets).

    Activity events are only subscribed at activity level.  Needs the Kafka
    connector on the class path.
    """
    topics = [S.PROCESS_INSTANCE, S.VARIABLE_UPDATE]
    if level == "activity":
        topics.append(S.ACTIVITY_INSTANCE)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("partition_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def read_message_files(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message files (Parquet) arriving in ``folder``, e.g. a broker's archive."""
    schema = "topic string, partition_no int, msg_offset bigint, broker_ts timestamp, msg_key string, value string"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, query: str, batch_id: int, partitions: Iterable[str]) -> None:
    (df.withColumns({QUERY: F.lit(query), BATCH: F.lit(batch_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, QUERY, BATCH).parquet(path))


def ingest_batch_writer(log_path: str, topics: Iterable[str] = S.TOPICS):
    """The ``foreachBatch`` function that decodes one micro-batch and writes log and quarantine at once.

    Nothing is kept in between, so a lost executor costs only its own tasks.
    """
    topics = tuple(topics)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sorted_messages(batch, topics), log_path, query_id(batch), batch_id, [S.SOURCE])

    return write


def start_ingest(messages: DataFrame, log_path: str, checkpoint: str,
                 topics: Iterable[str] = S.TOPICS, available_now: bool = True,
                 interval: str = "5 seconds") -> StreamingQuery:
    """Start ingesting a message stream into the event log.

    ``available_now`` processes everything available and stops (a restart
    later reads only new input); otherwise a micro-batch runs every
    ``interval`` until stopped.
    """
    w = (messages.writeStream.foreachBatch(ingest_batch_writer(log_path, topics))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def drain_stream(messages: DataFrame, log_path: str, checkpoint: str, topics: Iterable[str] = S.TOPICS) -> None:
    """Batch mode: process all available messages, then return."""
    start_ingest(messages, log_path, checkpoint, topics, available_now=True).awaitTermination()


def ingest_continuously(messages: DataFrame, log_path: str, checkpoint: str, topics: Iterable[str] = S.TOPICS,
                        interval: str = "5 seconds") -> StreamingQuery:
    """Poll every ``interval`` until stopped, committing each micro-batch."""
    return start_ingest(messages, log_path, checkpoint, topics, available_now=False,
                        interval=interval)


def read_ingested_log(spark: SparkSession, log_path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The event log written by a stream ingest, without the bookkeeping columns."""
    df = log_rows(read_compacted(spark, log_path))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_quarantine(spark: SparkSession, log_path: str) -> DataFrame:
    """Topic, offset and reason of the messages that a stream ingest could not use."""
    return unusable_rows(read_compacted(spark, log_path))
