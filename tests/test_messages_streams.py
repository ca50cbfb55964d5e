from __future__ import annotations

import glob
import json
import os
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from eventwide.plans import tables
from eventwide.session import work_folder
from eventwide.sources import messages as M
from eventwide.streaming import archive as A
from eventwide.streaming import ingest as G
from eventwide.streaming import state as T
from eventwide.operators import variables as V
from helpers import log, proc, var
from conftest import rows

MSG_SCHEMA = "topic string, partition_no int, msg_offset bigint, broker_ts timestamp, msg_key string, value string"


def messages(spark, values):
    data = [(t, 0, i, None, None, v) for i, (t, v) in enumerate(values)]
    return spark.createDataFrame(data, MSG_SCHEMA)


# Made-up messages for the test, including deliberately truncated and non-object JSON.
SAMPLE = [
    ("processInstance", json.dumps({"processInstanceId": "i1", "state": "ACTIVE", "startTime": 1000,
                                    "sequenceCounter": "3", "unknownField": 1, "activityId": "nope"})),
    ("variableUpdate", json.dumps({"processInstanceId": "i1", "variableName": "amount", "serializerName": "double",
                                   "doubleValue": 12.5, "revision": "2", "timestamp": "12.5",
                                   "textValue": None})),
    ("activityInstance", json.dumps({"processInstanceId": "i1", "activityInstanceId": "a1",
                                     "activityId": "task", "startTime": 5})),
    ("variableUpdate", '{"processInstanceId": "i1", "variableName": "trunc'),
    ("variableUpdate", "[1, 2]"),
    ("processInstance", json.dumps({"processInstanceId": "null", "state": "ACTIVE"})),
    ("processInstance", json.dumps({"state": "ACTIVE"})),
    ("processInstance", json.dumps({"processInstanceId": None})),
]


def test_decode_and_quarantine(spark):
    msgs = messages(spark, SAMPLE)
    decoded = {r["msg_offset"]: r for r in M.decode_topic_messages(msgs).collect()}
    assert set(decoded) == {0, 1, 2, 5, 6, 7}
    assert decoded[0]["sequenceCounter"] == 3 and decoded[0]["startTime"] == 1000
    assert decoded[1]["revision"] == 2 and decoded[1]["timestamp"] is None
    bad = rows(M.undecodable_messages(msgs), "msg_offset", "reason")
    assert bad == [(3, "invalid_json"), (4, "invalid_json"), (5, "blank_instance"), (6, "blank_instance"),
                   (7, "blank_instance")]


def test_event_log_from_messages(spark):
    out = M.messages_to_event_log(messages(spark, SAMPLE))
    assert out.columns == M.event_log_columns()
    got = {r["source_"]: r for r in out.collect()}
    assert set(got) == {"processInstance", "variableUpdate", "activityInstance"}
    assert got["processInstance"]["activity_id_"] is None
    assert got["processInstance"]["sequence_counter_"] == "3"
    assert got["variableUpdate"]["double_"] == "12.5" and got["variableUpdate"]["name_"] == "amount"
    assert got["activityInstance"]["act_inst_id_"] == "a1" and got["activityInstance"]["activity_id_"] == "task"


def test_available_now_ingest_matches_batch_and_restarts_without_repeats(spark):
    folder = work_folder(spark, "test-ingest")
    src = f"{folder}/in"
    messages(spark, SAMPLE[:4]).write.parquet(src)
    log_path, ckpt = f"{folder}/log", f"{folder}/ckpt"
    G.drain_stream(G.read_message_files(spark, src), log_path, ckpt)
    first = rows(G.read_ingested_log(spark, log_path, M.event_log_columns()))
    assert first == rows(M.messages_to_event_log(spark.read.parquet(src)))
    # A second run with nothing new adds nothing.
    G.drain_stream(G.read_message_files(spark, src), log_path, ckpt)
    assert rows(G.read_ingested_log(spark, log_path, M.event_log_columns())) == first
    # New messages arrive: only they are added.
    messages(spark, SAMPLE).where("msg_offset >= 4").write.mode("append").parquet(src)
    G.drain_stream(G.read_message_files(spark, src), log_path, ckpt)
    everything = rows(M.messages_to_event_log(spark.read.parquet(src)))
    assert rows(G.read_ingested_log(spark, log_path, M.event_log_columns())) == everything
    quarantined = G.read_quarantine(spark, log_path).select("msg_offset", "reason")
    assert rows(quarantined) == rows(M.undecodable_messages(spark.read.parquet(src)).select("msg_offset", "reason"))


def test_two_ingests_into_one_log_keep_each_other(spark):
    folder = work_folder(spark, "test-two-ingests")
    for i, part in enumerate((SAMPLE[:4], SAMPLE[4:])):
        messages(spark, part).write.parquet(f"{folder}/in{i}")
        G.drain_stream(G.read_message_files(spark, f"{folder}/in{i}"), f"{folder}/log", f"{folder}/ckpt{i}")
    both = spark.read.parquet(f"{folder}/in0", f"{folder}/in1")
    assert rows(G.read_ingested_log(spark, f"{folder}/log", M.event_log_columns())) == rows(M.messages_to_event_log(both))


def test_streamed_state_equals_batch(spark):
    folder = work_folder(spark, "test-state")
    ev = log(spark, proc("i1", "ACTIVE", start=1), var("i1", "a", "x", ts=5), var("i1", "a", "y", ts=3),
             proc("i1", "COMPLETED", end=9), var("i2", "b", "z", ts=1), var("", "c", "q"))
    ev.repartition(3).write.parquet(f"{folder}/log")
    stream = T.read_log_stream(spark, f"{folder}/log", ev.schema)
    states = T.stream_instance_states(spark, stream, f"{folder}/s", f"{folder}/sc")
    assert rows(states) == [("i1", "COMPLETED", 4, 9), ("i2", "ACTIVE", 1, 1)]
    stream = T.read_log_stream(spark, f"{folder}/log", ev.schema)
    latest = T.stream_latest_variables(spark, stream, f"{folder}/l", f"{folder}/lc")
    assert rows(latest, "proc_inst_id_", "name_", "value", "rev") == rows(
        V.latest_process_variables(ev), "proc_inst_id_", "name_", "value", "rev")


def test_merged_logs_keep_all_rows_and_columns(spark, sf001):
    merged, first, second = tables.merge_event_logs(spark, sf001), tables.table(spark, sf001, "event_log"), tables.ingest_messages_batch(spark, sf001)
    assert set(merged.columns) == {*first.columns, *second.columns} and {t for _, t in merged.dtypes} == {"string"}
    wanted = first.unionByName(second, allowMissingColumns=True).select(*merged.columns)
    assert merged.exceptAll(wanted).isEmpty() and wanted.exceptAll(merged).isEmpty()


def test_state_is_in_order_of_batches_not_of_clocks(spark):
    data = [("i", "old", 900, "q", 1), ("i", "new", 100, "q", 2)]  # written after a restart on a machine whose clock is behind
    path = work_folder(spark, "clocks")
    spark.createDataFrame(data, "proc_inst_id_ string, state_ string, state_written long, ingest_query string, state_batch int").write.parquet(path)
    assert rows(T.current_rows(spark, path, ["proc_inst_id_"])) == [("i", "new")]


def test_archive_replays_from_each_partitions_offset(spark):
    """Three arrivals and a run after each, a repeated arrival and an idle run: every message once, each run only what is new."""
    made = [(t, p, 3 * i + p, None, None, f"é{i}") for t in ("a", "A") for p in (0, 1) for i in range(40)]
    df = spark.createDataFrame(made, MSG_SCHEMA)
    target, sizes = work_folder(spark, "replay-test"), []

    def note(batch, _):
        sizes.append(batch.count())
        batch.write.mode("append").parquet(f"{target}/seen")

    for until in (30, 30, 60, 200, 200):
        A.archive_messages(df.where(F.col("msg_offset") < until), f"{target}/archive")
        stream = A.read_archive_stream(spark, f"{target}/archive")
        stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    want = [df.where(f"msg_offset >= {a} AND msg_offset < {b}").count() for a, b in ((0, 30), (30, 60), (60, 200))]
    assert [n for n in sizes if n] == want
    seen = spark.read.parquet(f"{target}/seen")
    assert rows(seen) == rows(df)
    assert {tuple(r) for r in A.partition_progress(seen).collect()} == {(t, p, 40, sum(len(f"é{i}".encode()) for i in range(40)), 118 + p) for t in ("a", "A") for p in (0, 1)}


def test_archived_messages_are_shuffled_once(spark):
    """Dropping copies and sorting need one shuffle together, and no other partitioning than by ranges of offsets."""
    made = [("a", i % 2, i // 4, None, None, "x") for i in range(40)]
    plan = A.in_order(spark.createDataFrame(made, MSG_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1


def test_archive_of_odd_messages(spark):
    """Missing topics, partitions and offsets are keys like others; copies come once, in one run or several; runs may be empty."""
    made = [("a", 0, 1, None, None, "x")] * 3 + [("a", 0, 2, None, "k", None), ("a", 0, None, None, None, "y"), (None, 0, 1, None, None, "z"), ("a", None, 1, None, None, "")] * 2
    df, path = spark.createDataFrame(made, MSG_SCHEMA).repartition(3), work_folder(spark, "odd-archive")
    for given in (df.limit(0), df.where("value = 'x'"), df.where("topic = 'a' AND partition_no = 0"), df.limit(0)):
        A.archive_messages(given, path)
    assert rows(spark.read.parquet(f"{path}/messages/*")) == rows(df.where("topic = 'a' AND partition_no = 0 AND msg_offset IS NOT NULL").distinct())
    A.archive_messages(df, f"{path}-all")
    assert rows(spark.read.parquet(f"{path}-all/messages/*")) == rows(df.distinct())


def test_continuous_ingest_resumes_after_a_stop(spark):
    folder = work_folder(spark, "stopped")
    for part in (SAMPLE[:3], SAMPLE[3:]):
        messages(spark, part).write.mode("append").parquet(f"{folder}/in")
        query = G.ingest_continuously(G.read_message_files(spark, f"{folder}/in"), f"{folder}/log", f"{folder}/ckpt", interval="1 second")
        query.processAllAvailable()
        query.stop()
    want = M.messages_to_event_log(spark.read.parquet(f"{folder}/in"))
    assert rows(G.read_ingested_log(spark, f"{folder}/log", want.columns)) == rows(want)


def stored_tables(df, name, layout):
    """A folder of tables with ``df`` as one file or as a folder of several, and another table beside it."""
    folder = work_folder(df.sparkSession, "tables")
    path = f"{folder}/{name}.parquet"
    if layout == "folder":
        df.repartition(3).write.parquet(path)
    else:
        df.coalesce(1).write.parquet(f"{folder}/_parts")
        local = folder.removeprefix("file:")
        [part] = glob.glob(f"{local}/_parts/*.parquet")
        shutil.copy(part, f"{local}/{name}.parquet")
    df.limit(1).write.parquet(f"{folder}/other_{name}.parquet")
    return folder


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_available_now_ingest_of_a_table(spark, layout):
    given = messages(spark, SAMPLE)
    found = tables.ingest_messages_available_now(spark, stored_tables(given, "messages", layout))
    assert rows(found) == rows(M.messages_to_event_log(given))


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_continuous_ingest_of_a_table(spark, layout):
    given = messages(spark, SAMPLE)
    found = tables.ingest_messages_continuous(spark, stored_tables(given, "messages", layout))
    assert rows(found) == rows(M.messages_to_event_log(given))


SMALL_LOG = (proc("i1", "ACTIVE", start=1), var("i1", "a", "x", ts=5), var("i1", "a", "y", ts=3), proc("i1", "COMPLETED", end=9), var("i2", "b", "z", ts=1))


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_instance_states_of_a_table(spark, layout):
    found = tables.stream_instance_states(spark, stored_tables(log(spark, *SMALL_LOG), "event_log", layout))
    assert rows(found) == [("i1", "COMPLETED", 4, 9), ("i2", "ACTIVE", 1, 1)]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_latest_variables_of_a_table(spark, layout):
    given = log(spark, *SMALL_LOG)
    found = tables.stream_latest_variables(spark, stored_tables(given, "event_log", layout))
    assert rows(found) == rows(V.latest_process_variables(given))


def test_archives_are_read_in_small_batches(spark):
    """A reader holds a few messages at a time, however many its file has."""
    made = spark.range(30_000).selectExpr("'t' AS topic", "0 AS partition_no", "id AS msg_offset", "timestamp'2024-01-01' AS broker_ts",
                                          "'' AS msg_key", "concat(id, repeat('x', 2000)) AS value")
    path = work_folder(spark, "large-archive")
    A.archive_messages(made.coalesce(1), path)
    reader = A.ArchiveReader(path)
    before, most, offsets = pa.total_allocated_bytes(), 0, []
    for span in reader.partitions({"t": {"0": 10}}, reader.latestOffset()):
        for batch in reader.read(span):
            most = max(most, pa.total_allocated_bytes() - before)
            offsets += batch["msg_offset"].to_pylist()
    assert sorted(offsets) == list(range(10, 30_000))
    assert most < 20_000_000  # the values have 60 MB
