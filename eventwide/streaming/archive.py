"""Archived topic messages, replayed as a stream with an offset for each partition, as a broker delivers them.

:func:`archive_messages` stores messages as files in the order of their offsets, with an index of the offsets that each file
spans.  The stream source ``message_archive`` reads that index to learn how far each topic's partitions go, and opens only the
files that hold new offsets.  A streaming query keeps the offset of every partition in its checkpoint and resumes each from there.

Spark plans and reads this source in Python processes, so the archive must be in a store that pyarrow opens as well
(a shared or mounted folder, HDFS, S3 or GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyarrow.dataset import ParquetFileFormat
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventwide.session import path_exists

MESSAGE = "topic string, partition_no int, msg_offset bigint, broker_ts timestamp, msg_key string, value string"
COLUMNS = ["topic", "partition_no", "msg_offset", "broker_ts", "msg_key", "value"]
ARROW = pa.schema([("topic", pa.string()), ("partition_no", pa.int32()), ("msg_offset", pa.int64()), ("broker_ts", pa.timestamp("us", "UTC")), ("msg_key", pa.string()), ("value", pa.string())])
PARTITION = ["topic", "partition_no"]
ORDER = [*PARTITION, "msg_offset"]
#: Messages decoded at a time, and bytes of a column read at a time.
BATCH_ROWS, READ_BUFFER = 2_000, 1 << 20


def in_order(messages: DataFrame) -> DataFrame:
    """One row for each offset, sorted; every task has a range of them.

    Rows with one offset meet in one range, so dropping all but one of them takes no shuffle of its own.
    """
    return messages.repartitionByRange(*ORDER).dropDuplicates(ORDER).sortWithinPartitions(*ORDER)


def archive_messages(messages: DataFrame, path: str) -> None:
    """Add messages beyond the last archived offset of their partition; rows with one offset are one message.

    The files of a run count once its index is written, which happens last.  A run that breaks off leaves nothing that readers see.
    """
    spark = messages.sparkSession
    new = messages.select(*COLUMNS)
    if path_exists(spark, f"{path}/index"):
        reached = spark.read.parquet(f"{path}/index").groupBy(*PARTITION).agg(F.max("last").alias("reached"))
        new = new.join(reached, PARTITION, "left").where("reached IS NULL OR msg_offset > reached").drop("reached")
    files = f"{path}/messages/{uuid.uuid4()}"
    in_order(new).write.parquet(files)
    written = spark.read.parquet(files).select(*ORDER, F.col("_metadata.file_path").alias("file"))
    index = written.groupBy("file", *PARTITION).agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    index.coalesce(1).write.mode("append").parquet(f"{path}/index")


@dataclass
class Span(InputPartition):
    """Messages of one partition in one file, from an offset up to another."""

    file: str
    topic: str
    partition_no: int
    start: int
    end: int


class ArchiveReader(DataSourceStreamReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def index(self) -> list[dict]:
        """A row for each file and partition in it."""
        store, path = _open(f"{self.path}/index")
        return pq.read_table(path, filesystem=store).to_pylist()

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The next offset of each partition, by topic and number."""
        out: dict[str, dict[str, int]] = {}
        for r in self.index():
            topic = out.setdefault(r["topic"], {})
            topic[str(r["partition_no"])] = max(topic.get(str(r["partition_no"]), 0), r["last"] + 1)
        return out

    def partitions(self, start: dict, end: dict) -> Sequence[Span]:
        out = []
        for r in self.index():
            topic, number = r["topic"], str(r["partition_no"])
            after, until = start.get(topic, {}).get(number, r["first"]), end.get(topic, {}).get(number, r["first"])
            if after <= r["last"] and r["first"] < until:
                out.append(Span(r["file"], topic, r["partition_no"], after, until))
        return out

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        """The span's messages in small batches, so that memory doesn't grow with the file."""
        store, path = _open(partition.file)
        wanted = pq.filters_to_expression([("topic", "=", partition.topic), ("partition_no", "=", partition.partition_no),
                                           ("msg_offset", ">=", partition.start), ("msg_offset", "<", partition.end)])
        groups = [g.id for g in ParquetFileFormat().make_fragment(path, store).subset(wanted).row_groups]
        with store.open_input_file(path) as source:
            file = pq.ParquetFile(source, buffer_size=READ_BUFFER, pre_buffer=False)
            for batch in file.iter_batches(BATCH_ROWS, row_groups=groups, columns=COLUMNS):
                yield from pa.Table.from_batches([batch]).filter(wanted).select(COLUMNS).cast(ARROW).to_batches()


class MessageArchive(DataSource):
    """The stream source of an archive: ``readStream.format("message_archive").load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "message_archive"

    def schema(self) -> str:
        return MESSAGE

    def streamReader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def read_archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream all archived messages, each partition from its earliest offset on."""
    spark.dataSource.register(MessageArchive)
    return spark.readStream.format("message_archive").load(path)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per partition: messages, bytes of their values, and the offset where the next run begins (streaming or batch)."""
    return messages.groupBy(*PARTITION).agg(F.count("*").alias("n_messages"), F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"),
                                            (F.max("msg_offset") + 1).alias("next_offset"))
