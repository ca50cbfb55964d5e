from __future__ import annotations

from pyspark.sql import functions as F

from eventwide.operators import events as E
from eventwide.operators import variables as V
from helpers import log, proc, var
from conftest import rows


def test_latest_compares_numbers_not_text(spark):
    ev = log(spark, var("i1", "a", "old", ts=9, rev=9), var("i1", "a", "new", ts=10, rev=10))
    assert rows(V.latest_process_variables(ev), "proc_inst_id_", "name_", "value", "rev") == [
        ("i1", "a", "new", 10)]


def test_later_null_or_empty_never_erases(spark):
    ev = log(spark, var("i1", "a", "kept", ts=1, rev=0), var("i1", "a", None, ts=2, rev=1),
             var("i1", "a", "", ts=3, rev=2))
    out = V.latest_process_variables(ev).collect()[0]
    assert out["value"] == "kept"
    assert out["rev"] == 2


def test_spaces_count_as_a_value(spark):
    ev = log(spark, var("i1", "a", "x", ts=1), var("i1", "a", " ", ts=2))
    assert V.latest_process_variables(ev).collect()[0]["value"] == " "


def test_ties_broken_by_sequence_then_revision_then_value(spark):
    ev = log(spark, var("i1", "a", "b", ts=5, seq=1, rev=0), var("i1", "a", "a", ts=5, seq=2, rev=0),
             var("i1", "c", "x", ts=5, seq=1, rev=1), var("i1", "c", "y", ts=5, seq=1, rev=1))
    got = {r["name_"]: r["value"] for r in V.latest_process_variables(ev).collect()}
    assert got == {"a": "a", "c": "y"}


def test_null_order_keys_rank_lowest(spark):
    ev = log(spark, var("i1", "a", "no-time", ts=None, rev=5), var("i1", "a", "timed", ts=1, rev=0),
             var("i1", "b", "garbage", ts="x", rev=0), var("i1", "b", "number", ts="-1", rev=0))
    got = {r["name_"]: r["value"] for r in V.latest_process_variables(ev).collect()}
    assert got == {"a": "timed", "b": "number"}


def test_decoding_follows_each_rows_own_type(spark):
    ev = log(spark, var("i1", "a", "7", vtype="long", ts=1), var("i1", "a", "7.5", vtype="double", ts=2),
             var("i1", "b", "{}", vtype="json", ts=1), var("i1", "c", None, vtype=None, ts=1))
    got = {r["name_"]: (r["value"], r["var_type_"]) for r in V.latest_process_variables(ev).collect()}
    assert got["a"] == ("7.5", "double")
    assert got["b"] == ("{}", "json")


def test_repeated_rows_change_nothing(spark):
    base = [var("i1", "a", "x", ts=1), var("i1", "a", "y", ts=2)]
    once = V.latest_process_variables(log(spark, *base))
    twice = V.latest_process_variables(log(spark, *(base + base)))
    assert rows(once) == rows(twice)


def test_result_ignores_partitioning(spark):
    events = [var(f"i{i % 7}", f"v{i % 3}", f"x{i}", ts=i % 5, seq=i % 4, rev=i % 2) for i in range(200)]
    ev = log(spark, *events)
    a = rows(V.latest_process_variables(ev.repartition(1)))
    b = rows(V.latest_process_variables(ev.repartition(13, "id_")))
    assert a == b


def test_blank_instances_and_lifecycle_rows_ignored(spark):
    ev = log(spark, var("", "a", "x"), var("null", "a", "x"), var(None, "a", "x"), var("NULL", "a", "x"),
             proc("i1", "ACTIVE"))
    assert rows(V.latest_process_variables(ev), "proc_inst_id_") == [("NULL",)]


def test_activity_latest_keeps_null_activity_within_instance(spark):
    ev = log(spark, var("i1", "a", "x", act=None, ts=1), var("i2", "a", "y", act=None, ts=2))
    assert rows(V.latest_activity_variables(ev), "proc_inst_id_", "act_inst_id_", "value") == [
        ("i1", None, "x"), ("i2", None, "y")]


def test_type_resolution(spark):
    ev = log(spark, var("i1", "n", "1", vtype="integer"), var("i1", "n", "1.5", vtype="double"),
             var("i1", "m", "1", vtype="integer"), var("i1", "m", "s", vtype="string"),
             var("i1", "k", "1", vtype="integer"), var("i1", "k", "2", vtype="long"),
             var("i1", "z", None, vtype=None), var("i1", "z", "x", vtype="null"),
             var("i1", "j", "{}", vtype="json"))
    got = dict(rows(V.resolve_variable_types(ev)))
    assert got == {"n": "double", "m": "string", "k": "long", "z": "string", "j": "json"}
    conflicts = {r["name_"]: (r["types"], r["resolved"]) for r in V.variable_type_conflicts(ev).collect()}
    assert conflicts == {"n": (["double", "integer"], "double"), "m": (["integer", "string"], "string"),
                         "k": (["integer", "long"], "long")}


def test_census_compares_revisions_as_numbers(spark):
    ev = log(spark, var("i1", "a", "x", rev=9), var("i1", "a", "y", rev=10), var("i1", "a", "z", rev="bad"),
             var("i1", "null", "q", rev=1))
    assert rows(V.variable_type_census(ev)) == [("a", "string", 10)]


def test_pivot_gives_zero_revision_for_absent_variables(spark):
    ev = log(spark, var("i1", "a", "x", rev=3), var("i2", "b", "y", rev=1))
    out = V.pivot_variables(V.latest_process_variables(ev), ["proc_inst_id_"], ["a"])
    assert rows(out) == [("i1", "x", 3), ("i2", None, 0)]


def test_rename_is_one_simultaneous_substitution(spark):
    ev = log(spark, var("i1", "carrier_rev", "1"), var("i1", "carrier", "2"), var("i1", "b", "3"),
             var("i1", "f", "4"), var("i1", None, None))
    out = E.rename_variables(ev, [("carrier_rev", "carrier"), ("carrier", "carrier_name"), ("b", "f"),
                                  ("score", ""), ("", "orphan"), (None, "x")])
    assert sorted(r["name_"] or "" for r in out.collect()) == ["", "carrier", "carrier_name", "f", "f"]


def test_filter_variables_keeps_lifecycle_rows(spark):
    ev = log(spark, var("i1", "notes", "x"), var("i1", "_CORRELATION_ID_k", "x"), var("i1", "Notes", "x"),
             proc("i1", "ACTIVE"))
    out = E.filter_variables(ev, ["notes"])
    assert sorted(str(r["name_"]) for r in out.collect()) == ["None", "Notes"]


def test_compact_log_has_lifecycle_plus_latest(spark):
    ev = log(spark, proc("i1", "ACTIVE"), proc("i1", "ACTIVE"), var("i1", "a", "x", ts=1),
             var("i1", "a", "y", ts=2))
    out = V.compact_event_log(ev)
    assert rows(out, "source_", "name_", "value") == [
        ("processInstance", None, None), ("processInstance", None, None), ("variableUpdate", "a", "y")]


def test_approx_distinct_close_to_exact(spark):
    ev = log(spark, *[var(f"i{i}", "a", str(i % 300)) for i in range(1000)])
    row = V.approx_distinct_values(ev).collect()[0]
    assert abs(row["n_distinct"] - 300) <= 15
    assert row["n_updates"] == 1000


def test_decode_values_keeps_repeats(spark):
    e = var("i1", "a", "x")
    out = V.decode_values(log(spark, e, e), keep=["proc_inst_id_"])
    assert out.where(F.col("value") == "x").count() == 2
