"""Builders for small event logs used across the tests."""

from __future__ import annotations

LOG_COLUMNS = ("id_ proc_inst_id_ execution_id_ proc_def_id_ proc_def_key_ source_ event_type_ "
               "sequence_counter_ timestamp_ start_time_ end_time_ duration_ business_key_ start_user_id_ "
               "start_act_id_ end_act_id_ super_process_instance_id_ delete_reason_ tenant_id_ state_ "
               "act_inst_id_ parent_act_inst_id_ activity_id_ activity_name_ activity_type_ task_assignee_ "
               "task_id_ name_ var_type_ rev_ long_ double_ text_ text2_ variable_instance_id_").split()


def log(spark, *events: dict):
    """An all-text event log from dicts naming only the columns they set."""
    data = [tuple(None if e.get(c) is None else str(e.get(c)) for c in LOG_COLUMNS) for e in events]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in LOG_COLUMNS))


def var(inst, name, value, vtype="string", ts=None, seq=None, rev=0, act=None, id_=None):
    slot = {"string": "text_", "null": "text_", "boolean": "long_", "integer": "long_", "long": "long_",
            "date": "long_", "double": "double_"}.get(vtype, "text2_")
    e = {"id_": id_ or f"{inst}-{name}-{rev}-{ts}-{seq}", "proc_inst_id_": inst, "source_": "variableUpdate",
         "name_": name, "var_type_": vtype, "rev_": rev, "timestamp_": ts, "sequence_counter_": seq,
         "act_inst_id_": act}
    e[slot] = value
    return e


def proc(inst, state, start=None, end=None, duration=None, business_key=None, seq=None, **extra):
    e = {"id_": f"{inst}-p-{state}-{seq}", "proc_inst_id_": inst, "source_": "processInstance", "state_": state,
         "start_time_": start, "end_time_": end, "duration_": duration, "business_key_": business_key,
         "sequence_counter_": seq}
    e.update(extra)
    return e


def act(inst, act_id, activity, start=None, end=None, seq=None, **extra):
    e = {"id_": f"{inst}-a-{act_id}-{seq}-{end}", "proc_inst_id_": inst, "source_": "activityInstance",
         "act_inst_id_": act_id, "activity_id_": activity, "start_time_": start, "end_time_": end,
         "sequence_counter_": seq}
    e.update(extra)
    return e
