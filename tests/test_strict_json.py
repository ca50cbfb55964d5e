"""JSON is accepted only as a whole, and its numbers stay as written.  All values are made up for the tests."""

from __future__ import annotations

import logging

from eventwide.functions.columns import register_sql_functions
from eventwide.functions.jsonfields import json_fields
from eventwide.operators import features as X
from eventwide.sources import messages as M
from test_messages_streams import messages

NUMBERS = ["12345678.9", "1.50", "1e3", "-0.12345678901234567890", "7", "-12", "1E-7"]
NOT_JSON = ["{'processInstanceId': 'i'}", '{"processInstanceId": "i", "doubleValue": NaN}', '{"processInstanceId": "i"} x',
            '{"processInstanceId": "i"},{"processInstanceId": "i"}', '{"processInstanceId": "i"}] [', "] [", "3", "", None,
            '{"processInstanceId": "i", "doubleValue": 01.5}', '{"processInstanceId": "i"},{}]', '{"processInstanceId": "i"},0]', '{"processInstanceId": "i"}]']


def test_messages_keep_numbers_as_written(spark):
    text = '{"processInstanceId": "i", "variableName": "1.50, \\"2.50\\"", "revision": 12, "doubleValue": %s, "complexValue": {"a": 1}}'
    log = M.messages_to_event_log(messages(spark, [("variableUpdate", text % n) for n in NUMBERS]))
    got = log.select("double_", "name_", "rev_", "text2_").collect()
    assert sorted(r[0] for r in got) == sorted(NUMBERS)
    assert {tuple(r[1:]) for r in got} == {('1.50, "2.50"', "12", '{"a":1}')}


def test_text_that_is_no_json_object_is_quarantined(spark):
    msgs = messages(spark, [("variableUpdate", v) for v in NOT_JSON])
    assert M.decode_topic_messages(msgs).isEmpty() and M.messages_to_event_log(msgs).isEmpty()
    assert {r["reason"] for r in M.undecodable_messages(msgs).collect()} == {"invalid_json"}
    assert M.undecodable_messages(msgs).count() == len(NOT_JSON)


def test_decoded_messages_keep_fields_of_other_topics(spark):
    value = '{"processInstanceId": "i", "state": "s", "timestamp": 5, "variableName": "v"}'
    row = M.decode_topic_messages(messages(spark, [("activityInstance", value)])).collect()[0]
    assert (row["state"], row["timestamp"], row["variableName"]) == ("s", 5, "v")


def test_json_fields_are_strict_and_exact(spark):
    values = ['{"n": %s, "s": "x 1.50", "o": {"a": 1.5}, "z": null}' % n for n in NUMBERS]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(json_fields("v").alias("f"))
    got = [{f["key"]: (f["scalar"], f["text"]) for f in r["f"]} for r in df.collect()]
    assert [g["n"] for g in got] == [(True, n) for n in NUMBERS]
    assert all(g["s"] == (True, "x 1.50") and g["o"] == (False, None) and g["z"] == (True, None) for g in got)
    bad = spark.createDataFrame([(v,) for v in [*NOT_JSON, '{"a": 1, "a": 2}']], "v string").select(json_fields("v").alias("f"))
    assert {r["f"] for r in bad.collect()} == {None}


def test_long_values_do_not_exhaust_the_stack(spark):
    value = '{"a": "%s", "b": [%s], "c": 1.50}' % ('\\"x' * 100_000, ",".join(["1.5", '"y"'] * 20_000))
    found = spark.createDataFrame([(value,)], "v string").select(json_fields("v").alias("f")).collect()[0]["f"]
    assert {f["key"]: f["text"] for f in found}["c"] == "1.50"


def test_sql_function_rejects_a_final_newline(spark):
    register_sql_functions(spark)
    assert [tuple(r) for r in spark.sql("SELECT is_long('123\\n'), is_long('-123')").collect()] == [(False, True)]


def test_hashing_warns_of_unknown_columns(spark, sf001, caplog):
    from eventwide.plans import tables

    with caplog.at_level(logging.WARNING, logger=X.log.name):
        out = tables.hash_columns(spark, sf001)
    assert out.columns == ["id_", "start_user_id_", "state_", "task_assignee_"] and "no_such_column_" in caplog.text
