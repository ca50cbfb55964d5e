"""Folding the many small files of a stream-ingested log into few large ones.

Every micro-batch writes its own files.  :func:`compact_log` copies the
finished batches, per event kind, into a new segment beside the log, and
then records how far it got; that record is what makes the segment count.
A compaction that breaks off leaves an unrecorded segment, which readers
ignore, and the next one starts from the same place.

Nothing is deleted.  Readers skip the batches that are in segments by their
partition, so these can be removed under the storage's own retention rules.
One compaction of a log runs at a time; ingests may go on meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide import schema as S
from eventwide.session import path_exists

BATCH = "ingest_batch"
#: The id that a streaming query keeps in its checkpoint: batch numbers are only unique within it.
QUERY = "ingest_query"
SEGMENT = "segment"


def _segments(log_path: str) -> str:
    return f"{log_path}-segments"


def _progress(log_path: str) -> str:
    return f"{log_path}-progress"


def batches_after(log: DataFrame, last: dict[str, int]) -> DataFrame:
    """The batches beyond the last one given for their query; the others' files are not read."""
    for query, batch in last.items():
        log = log.where((F.col(QUERY) != query) | (F.col(BATCH) > batch))
    return log


def newest_batches(log: DataFrame) -> dict[str, int]:
    """The newest batch of each streaming query (one entry per checkpoint) that wrote to a log."""
    return {r[0]: r[1] for r in log.groupBy(QUERY).agg(F.max(BATCH)).collect()}


def compacted_batches(spark: SparkSession, log_path: str) -> dict[str, int]:
    """Per streaming query, the last batch that is in a recorded segment."""
    if not path_exists(spark, _progress(log_path)):
        return {}
    return newest_batches(spark.read.parquet(_progress(log_path)))


def compact_log(spark: SparkSession, log_path: str) -> None:
    """Fold every finished batch that is in no segment yet into a new one.

    A streaming query starts a batch only after it has committed the one
    before, so all but its newest batch are finished.
    """
    rest = batches_after(spark.read.parquet(log_path), compacted_batches(spark, log_path))
    finished = {query: batch - 1 for query, batch in newest_batches(rest).items()}
    rows = rest.where(F.lit(False))
    for query, batch in finished.items():
        rows = rows.unionByName(rest.where((F.col(QUERY) == query) & (F.col(BATCH) <= batch)))
    if rows.isEmpty():
        return
    segment = str(uuid.uuid4())
    # Adaptive execution splits a kind with many rows over several files.
    (rows.drop(QUERY, BATCH).hint("rebalance", F.col(S.SOURCE))
     .write.partitionBy(S.SOURCE).parquet(f"{_segments(log_path)}/{SEGMENT}={segment}"))
    done = spark.createDataFrame([(segment, q, b) for q, b in finished.items()], f"{SEGMENT} string, {QUERY} string, {BATCH} int")
    done.coalesce(1).write.mode("append").parquet(_progress(log_path))


def read_compacted(spark: SparkSession, log_path: str) -> DataFrame:
    """A log's rows: those in segments, and the batches that are in none."""
    log = spark.read.parquet(log_path)
    done = compacted_batches(spark, log_path)
    if not done:
        return log.drop(QUERY, BATCH)
    recorded = spark.read.parquet(_progress(log_path)).select(SEGMENT).distinct()
    folded = spark.read.parquet(_segments(log_path)).join(recorded, SEGMENT, "left_semi").drop(SEGMENT)
    return batches_after(log, done).drop(QUERY, BATCH).unionByName(folded)
