from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows
from eventwide.operators import events as E
from eventwide.plans import jobs as J
from eventwide.plans import tables
from eventwide.plans.spec import Spec, VariableSetting
from eventwide.session import work_folder
from eventwide.sources import messages as M
from eventwide.streaming import compaction as C
from eventwide.streaming import ingest as G
from helpers import act, log, proc, var
from test_messages_streams import SAMPLE, messages


def test_compaction_keeps_all_rows(spark, monkeypatch):
    folder = work_folder(spark, "test-compaction")
    log_path = f"{folder}/log"

    def ingest(i):
        messages(spark, SAMPLE[:3]).withColumn("msg_offset", F.col("msg_offset") + i).write.mode("append").parquet(f"{folder}/in")
        G.drain_stream(G.read_message_files(spark, f"{folder}/in"), log_path, f"{folder}/checkpoint")

    def same():
        wanted = M.messages_to_event_log(spark.read.parquet(f"{folder}/in"))
        return rows(G.read_ingested_log(spark, log_path, M.event_log_columns())) == rows(wanted)

    for i in range(3):
        ingest(i)
    # A compaction that breaks off before it is recorded changes nothing.
    with monkeypatch.context() as m:
        m.setattr(C, "_progress", lambda path: f"{path}-progress" if not C.path_exists(spark, f"{path}-segments") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            C.compact_log(spark, log_path)
    assert same() and C.compacted_batches(spark, log_path) == {}
    C.compact_log(spark, log_path)
    assert same() and list(C.compacted_batches(spark, log_path).values()) == [1]
    C.compact_log(spark, log_path)
    assert same()
    ingest(3)
    assert same()
    C.compact_log(spark, log_path)
    assert same() and list(C.compacted_batches(spark, log_path).values()) == [2]


def test_a_failing_user_step_stops_the_job(spark):
    with pytest.raises(ZeroDivisionError):
        J.process_table(log(spark, proc("i", "ACTIVE")), Spec(table_steps=(lambda df: 1 / 0,)))


def test_values_without_an_activity_reach_later_activities(spark):
    ev = log(spark, act("i", "a1", "x", start=10), act("i", "a2", "y", start=20), act("i", "a3", "z", start=20 + 3 * 86_400_000),
             act("j", "b1", "x", start=30), var("i", "v", "first", ts=20), var("i", "v", "own", ts=25, act="a2"), var("i", "w", "free", ts=20),
             var("i", "w", "later", ts=30), var("i", "u", "always"))
    got = {r["act_inst_id_"]: (r["v"], r["w"], r["u"]) for r in J.activity_table(ev, Spec(level="activity")).collect()}
    assert got == {"a1": (None, None, "always"), "a2": ("own", "free", "always"), "a3": ("own", "later", "always"), "b1": (None, None, None)}


def test_scoring_columns_have_the_names_of_training(spark):
    spec = Spec(variables=(VariableSetting("claim_total", "double"),), renames=(("claim_amount", "claim_total"),))
    requests = spark.createDataFrame([("i", "1.5")], "processInstanceId string, claimAmount string")
    trained = J.process_table(log(spark, var("i", "claim_amount", "2.5", vtype="double")), spec)
    scored = J.prediction_table(requests, spec)
    assert dict(scored.dtypes)["claim_total"] == dict(trained.dtypes)["claim_total"] == "double"
    assert scored.collect()[0]["claim_total"] == 1.5
    with pytest.raises(ValueError, match="riskScore"):
        J.prediction_table(requests, spec.with_(prediction_variables=("claimAmount", "riskScore")))
