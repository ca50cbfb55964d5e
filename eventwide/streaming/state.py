"""Continuously maintained per-instance state from an event log read as a stream.

Streaming aggregations keep their state in the checkpointed state store and
emit changed keys each micro-batch (update mode).  ``foreachBatch`` writes
those changes into partitions named by the query and batch ids with dynamic
overwrite, so a replayed batch replaces its own output and no other query's.
The current state of a key is in the newest batch of the newest query, which :func:`current_rows`
selects with one partial/final aggregate.

All aggregates are commutative maxima and counts, so arrival order and late
rows do not change the result.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventwide import schema as S
from eventwide.functions.columns import as_number, has_instance, process_state
from eventwide.operators.variables import latest_process_variables
from eventwide.streaming.ingest import QUERY, query_id

BATCH = "state_batch"
WRITTEN = "state_written"


def read_log_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet") -> DataFrame:
    """Stream event-log Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(folder)


def instance_state_updates(events: DataFrame) -> DataFrame:
    """Per instance: state, number of events and the latest event time seen (streaming or batch)."""
    last = F.greatest(as_number(S.TIMESTAMP), as_number(S.START), as_number(S.END))
    return (events.where(has_instance()).groupBy(S.INSTANCE)
            .agg(process_state().alias(S.STATE), F.count(F.lit(1)).alias("n_events"),
                 F.max(last).try_cast("bigint").alias("last_event_ms")))


def _writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        made = {WRITTEN: F.lit(time.time_ns()), QUERY: F.lit(query_id(batch)), BATCH: F.lit(batch_id)}
        (batch.withColumns(made).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(QUERY, BATCH).parquet(path))
    return write


def start_state_stream(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       interval: str = "5 seconds") -> StreamingQuery:
    """Run a streaming aggregation, writing each batch's changed keys under ``path``."""
    w = (updates.writeStream.outputMode("update").foreachBatch(_writer(path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key: by batch within a query, so that no clock matters when one is restarted.

    Queries (one per checkpoint) are in the order in which they began to write.
    """
    df = spark.read.parquet(path)
    values = [n for n in df.columns if n not in keys and n not in (WRITTEN, QUERY, BATCH)]
    queries = [r[0] for r in df.groupBy(QUERY).agg(F.min(WRITTEN).alias("began")).orderBy("began", QUERY).collect()]
    place = F.array_position(F.array(*[F.lit(q) for q in queries]), F.col(QUERY))
    newest = F.max(F.struct(place.alias("_q"), F.col(BATCH).alias("_b"), *[F.col(n) for n in values]))
    return (df.groupBy(*keys).agg(newest.alias("_n"))
            .select(*keys, *[F.col("_n")[n].alias(n) for n in values]))


def stream_instance_states(spark: SparkSession, events: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Drain a log stream into per-instance states and return the current state of each instance."""
    start_state_stream(instance_state_updates(events), path, checkpoint).awaitTermination()
    return current_rows(spark, path, [S.INSTANCE])


def stream_latest_variables(spark: SparkSession, events: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Drain a log stream into the latest value of each instance variable and return it."""
    start_state_stream(latest_process_variables(events), path, checkpoint).awaitTermination()
    return current_rows(spark, path, [S.INSTANCE, S.NAME])
