from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from eventwide.operators import events as E
from eventwide.plans import jobs as J
from eventwide.plans.spec import ColumnSetting, Spec, VariableSetting
from eventwide.session import work_folder
from helpers import act, log, proc, var
from conftest import rows


def small_log(spark):
    return log(
        spark,
        proc("i1", "ACTIVE", start=1000, business_key="BK1", seq=0, start_user_id_="u1", tenant_id_="t"),
        proc("i1", "COMPLETED", end=5000, duration=4000, seq=1, end_act_id_="End"),
        act("i1", "a1", "register", start=1100, end=1200, seq=0, activity_type_="userTask"),
        act("i1", "a2", "approve_claim", start=1300, seq=0),
        var("i1", "amount", "10.5", vtype="double", ts=1150, rev=0, act="a1"),
        var("i1", "amount", "12.25", vtype="double", ts=1350, rev=1, act="a2"),
        var("i1", "approved", "1", vtype="boolean", ts=1160, rev=0, act="a1"),
        var("i1", "profile", '{"name": "x", "age": 3, "tags": [1]}', vtype="json", ts=1170, act="a1"),
        var("i1", "notes", "secret", ts=1180, act="a1"),
        var("i1", "b", "merged", ts=1190, rev=4, act="a1"),
        proc("i2", "ACTIVE", start=2000, business_key="BK2", seq=0),
        var("i2", "amount", "n/a", vtype="string", ts=2100, rev=0),
        var("i2", "due date", "2025-03-17 08:00", vtype="string", ts=2100),
        var("", "amount", "1", vtype="double"),
    )


SPEC = Spec(
    variables=(VariableSetting("amount", "double"), VariableSetting("approved", "boolean"),
               VariableSetting("notes", "string", use=False), VariableSetting("due date", "date", "yyyy-MM"),
               VariableSetting("f", "string")),
    renames=(("b", "f"),),
    columns=(ColumnSetting("start_user_id_", "string", hash=True), ColumnSetting("tenant_id_", "string", use=False),
             ColumnSetting("duration_", "long")),
)


def test_process_table(spark):
    out = J.process_table(small_log(spark), SPEC)
    got = {r["proc_inst_id_"]: r for r in out.collect()}
    assert set(got) == {"i1", "i2"}
    i1, i2 = got["i1"], got["i2"]
    assert (i1["state_"], i1["duration_"], i1["business_key_"]) == ("COMPLETED", 4000, "BK1")
    assert i1["amount"] == 12.25 and i1["amount_rev"] == 1 and i1["approved"] is True
    assert i1["profile_name"] == "x" and i1["profile_age"] == "3" and "profile_tags" not in out.columns
    assert i1["f"] == "merged" and i1["f_rev"] == 4 and "b" not in out.columns
    assert i1["start_user_id_"] == hashlib.sha1(b"u1").hexdigest()
    assert "notes" not in out.columns and "tenant_id_" not in out.columns
    assert i2["amount"] is None and i2["approved_rev"] == 0
    assert i2["due_date"] == dt.date(2025, 3, 1)


def test_process_table_ignores_partitioning(spark):
    ev = small_log(spark)
    assert rows(J.process_table(ev.repartition(1), SPEC)) == rows(J.process_table(ev.repartition(7), SPEC))


def test_activity_table_carries_values_forward(spark):
    out = J.activity_table(small_log(spark), SPEC.with_(level="activity"))
    got = {r["act_inst_id_"]: r for r in out.collect()}
    assert set(got) == {"a1", "a2"}
    assert got["a1"]["amount"] == 10.5 and got["a2"]["amount"] == 12.25
    assert got["a2"]["approved"] is True and got["a2"]["profile_name"] == "x"
    assert got["a1"]["activity_id_"] == "register" and got["a1"]["start_time_"] == 1100
    assert not [c for c in out.columns if c.endswith("_rev")]


def test_marker_cut_and_filters(spark):
    ev = small_log(spark)
    cut = J.activity_table(ev, SPEC.with_(level="activity", marker="approve%"))
    assert sorted(r["act_inst_id_"] for r in cut.collect()) == ["a1", "a2"]
    only_i2 = J.process_table(ev, SPEC.with_(query="proc_inst_id_ = 'i2'"))
    assert [r["proc_inst_id_"] for r in only_i2.collect()] == ["i2"]
    with pytest.raises(E.EmptyResultError):
        J.process_table(ev, SPEC.with_(query="proc_inst_id_ = 'none'"))


def test_variable_names_colliding_with_columns_raise(spark):
    ev = log(spark, proc("i1", "ACTIVE"), var("i1", "Business_Key_", "x"))
    with pytest.raises(E.ColumnCollisionError):
        J.process_table(ev, Spec())


def test_csv_export_to_process_table(spark):
    folder = work_folder(spark, "test-export")
    path = folder.removeprefix("file:") + "/export.csv"
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # A made-up two-instance export; id_, proc_inst_id_ and state_ repeat as in real exports.
    lines = ["id_;proc_inst_id_;business_key_;state_;start_time_;id_;proc_inst_id_;name_;var_type_;rev_;long_;double_;text_;text2_;state_",
             'p1;p1; key ;COMPLETED;2024-01-01 10:00:00.000;v1;p1;amount;double;0;;1.5;;;CREATED',
             'p1;p1; key ;COMPLETED;2024-01-01 10:00:00.000;v2;p1;note;string;1;;;"";;CREATED',
             'p2;p2;k2;ACTIVE;2024-01-02 10:00:00.000;v3;p2;amount;double;2;;2.5;;;CREATED',
             ';;kx;ACTIVE;;v4;;amount;double;0;;9;;;CREATED']
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    out = J.csv_process_table(spark, path, ";", Spec(variables=(VariableSetting("amount", "double"),)))
    got = {r["proc_inst_id_"]: r for r in out.collect()}
    assert set(got) == {"p1", "p2"}
    assert got["p1"]["state_"] == "COMPLETED" and got["p1"]["business_key_"] == " key "
    assert got["p1"]["amount"] == 1.5 and got["p2"]["amount_rev"] == 2
    assert got["p1"]["note"] is None and got["p1"]["note_rev"] == 1


def test_export_rows_give_durations(spark):
    folder = work_folder(spark, "test-durations")
    lines = ["id_;proc_inst_id_;duration_;state_;id_;proc_inst_id_;name_;var_type_;rev_;text_;long_;double_;text2_", "p1;p1;4000;COMPLETED;v1;p1;note;string;0;a;;;", "p2;p2;70;ACTIVE;v2;p2;note;string;0;b;;;"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    out = J.csv_process_table(spark, folder, ";")
    assert {(r["proc_inst_id_"], r["duration_"]) for r in out.collect()} == {("p1", 4000), ("p2", 70)}


def test_disabling_a_variable_keeps_names_that_begin_alike(spark):
    ev = log(spark, proc("i1", "ACTIVE", start=1, start_user_id_="u1"), var("i1", "claim", "x"), var("i1", "claim_amount", "y"), var("i1", "start", "z"), var("i2", "claim", "x"))
    off = tuple(VariableSetting(n, "string", use=False) for n in ("claim", "start"))
    out = J.process_table(ev, Spec(variables=off))
    got = {r["proc_inst_id_"]: r for r in out.collect()}
    assert {"claim_amount", "claim_amount_rev", "start_user_id_"} <= set(out.columns) and not {"claim", "claim_rev", "start"} & set(out.columns)
    assert got["i1"]["claim_amount"] == "y" and got["i1"]["start_user_id_"] == "u1"
    assert set(got) == {"i1", "i2"}  # i2 has updates of a disabled variable alone


def test_a_row_filter_leaves_attributes_alone(spark):
    ev = log(spark, proc("i1", "ACTIVE", start=1, business_key_="BK"), var("i1", "a", "x"), proc("i2", "ACTIVE", start=1))
    out = J.process_table(ev, Spec(query="source_ = 'variableUpdate'")).collect()
    assert [(r["proc_inst_id_"], r["business_key_"], r["a"]) for r in out] == [("i1", "BK", "x")]


def test_prediction_rows_match_training_names(spark):
    rows_ = spark.createDataFrame(
        [(1, "i1", "12.5", "true", '{"name": "a", "age": 3}', "Jane"), (2, "i2", "n/a", None, "bad", None)],
        "request_id bigint, processInstanceId string, claimAmount string, approved string, "
        "customerProfile string, adjusterName string")
    spec = Spec(variables=(VariableSetting("claim_amount", "double"), VariableSetting("approved", "boolean")),
                columns=(ColumnSetting("adjuster_name_", "string", hash=True),))
    out = J.prediction_table(rows_, spec)
    assert out.columns == ["request_id_", "proc_inst_id_", "claim_amount", "approved", "customer_profile_",
                           "adjuster_name_", "customer_profile__age", "customer_profile__name"]
    got = {r["proc_inst_id_"]: r for r in out.collect()}
    assert got["i1"]["claim_amount"] == 12.5 and got["i1"]["approved"] is True
    assert got["i2"]["claim_amount"] is None and got["i2"]["adjuster_name_"] is None
    assert got["i1"]["customer_profile__name"] == "a"


def test_export_with_a_multi_character_delimiter(spark):
    from eventwide.sources.history import read_history_csv
    folder = work_folder(spark, "test-export-multi").removeprefix("file:")
    import os
    os.makedirs(folder, exist_ok=True)
    # A made-up two-row export separated by "||".
    with open(f"{folder}/export.csv", "w") as f:
        f.write("﻿id_||proc_inst_id_||id_||name_||var_type_||text_||rev_\r\n"
                "p1||p1||v1||a||string|| x ||3\r\n"
                "p2||p2||v2||b||string||y||1\r\n")
    out = read_history_csv(spark, f"{folder}/export.csv", "||")
    assert out.columns == ["id_", "proc_inst_id_", "name_", "var_type_", "text_", "rev_", "source_"]
    assert rows(out, "id_", "text_", "rev_") == [("p1", " x ", 3), ("p2", "y", 1)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_tables_plan_without_python_or_global_sorts(spark):
    import re
    ev = small_log(spark)
    for df in (J.process_table(ev, SPEC), J.activity_table(ev, SPEC.with_(level="activity"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        # A global sort prints as "Sort [...], true"; sorts inside aggregates and windows are local.
        assert not re.search(r"Sort \[[^\]]*\], true", plan)


def test_row_filter_leaves_activity_attributes(spark):
    spec = SPEC.with_(level="activity", query="source_ = 'variableUpdate'")
    got = {r["act_inst_id_"]: r for r in J.activity_table(small_log(spark), spec).collect()}
    assert (got["a1"]["activity_id_"], got["a1"]["start_time_"], got["a1"]["end_time_"]) == ("register", 1100, 1200)
    assert set(J.activity_table(small_log(spark), spec.with_(query="act_inst_id_ = 'a2'")).select("act_inst_id_").collect()) == {("a2",)}


def test_revisions_are_ints(spark):
    types = dict(J.process_table(small_log(spark), SPEC).dtypes)
    assert {t for n, t in types.items() if n.endswith("_rev")} == {"int"}
