"""Jobs without a SQL statement, checked against plain-Python restatements over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from eventwide.plans import tables as T

TEXT, LONG, DOUBLE = ("string", "null"), ("boolean", "integer", "long", "date"), ("double",)


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


def records(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def blank(x):
    return x is None or x in ("", "null")


def decoded(r):
    t = r["var_type_"]
    if t in TEXT:
        return r["text_"]
    if t in LONG:
        return r["long_"]
    if t in DOUBLE:
        return r["double_"]
    return r["text2_"]


class Duplicate(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def json_object(text, strict=True):
    """The top-level object of a JSON text (numbers kept as written), or None."""
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dups if strict else None,
                       parse_float=str, parse_int=str, parse_constant=lambda s: (_ for _ in ()).throw(ValueError()))
    except (ValueError, Duplicate):
        return None
    return v if isinstance(v, dict) else None


def scalar_text(v):
    if isinstance(v, (dict, list)) or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def number(x):
    try:
        f = float(x)
    except (TypeError, ValueError):
        return None
    return f if math.isfinite(f) else None


def updates(folder):
    return [r for r in records(folder, "event_log") if r["source_"] == "variableUpdate"
            and not blank(r["proc_inst_id_"]) and r["name_"] is not None]


def latest(folder):
    groups = {}
    for r in updates(folder):
        groups.setdefault((r["proc_inst_id_"], r["name_"]), []).append(r)
    out = {}
    for key, rs in groups.items():
        def order(r):
            v = decoded(r)
            return tuple((n is not None, n or 0.0) for n in (number(r["timestamp_"]), number(r["sequence_counter_"]),
                                                             number(r["rev_"]))) + ((v is not None, v or ""),)
        good = [r for r in rs if decoded(r) not in (None, "")]
        out[key] = max(good, key=order) if good else None
    return {k: (decoded(r) if r else None) for k, r in out.items()}


def test_discover_json_keys(spark, data_dir):
    for folder in folders(data_dir):
        want = set()
        for r in updates(folder):
            obj = json_object(decoded(r))
            for k, v in (obj or {}).items():
                if not isinstance(v, (dict, list)):
                    want.add((r["name_"], k, f"{r['name_']}_{k}"))
        got = {tuple(x) for x in T.discover_json_keys(spark, folder).collect()}
        assert got == want, folder


def test_flatten_json_variables(spark, data_dir):
    for folder in folders(data_dir):
        disabled = {r["variable_name"] for r in records(folder, "var_settings") if r["use_variable"] is False}
        want = set()
        for (inst, name), value in latest(folder).items():
            if name in disabled:
                continue
            for k, v in (json_object(value) or {}).items():
                want.add((inst, name, f"{name}_{k}", scalar_text(v)))
        got = {tuple(x) for x in T.flatten_json_variables(spark, folder).collect()}
        assert {g[:3] for g in got} == {w[:3] for w in want}, folder
        differ = [(g, w) for g in got for w in want if g[:3] == w[:3] and g != w]
        # Numbers are compared by value: the parser may re-render a decimal such as 1.50 as 1.5.
        for g, w in differ:
            assert number(g[3]) is not None and number(g[3]) == number(w[3]), (g, w)


def test_decode_and_quarantine_messages(spark, data_dir):
    ints = ("revision", "sequenceCounter", "timestamp", "startTime", "endTime")
    for folder in folders(data_dir):
        want_rows, want_bad = set(), set()
        for m in records(folder, "messages"):
            obj = json_object(m["value"], strict=False)
            if obj is None:
                want_bad.add((m["topic"], m["msg_offset"], "invalid_json"))
                continue
            if blank(obj.get("processInstanceId")):
                want_bad.add((m["topic"], m["msg_offset"], "blank_instance"))

            def integer(v):
                s = str(v) if v is not None and not isinstance(v, (dict, list, bool)) else None
                return int(s) if s is not None and re.fullmatch(r"-?[0-9]+", s) and abs(int(s)) < 2 ** 63 else None

            row = (m["topic"], m["msg_offset"], obj.get("processInstanceId"), obj.get("variableName"),
                   obj.get("serializerName"), *[integer(obj.get(f)) for f in ints], obj.get("state"),
                   obj.get("activityInstanceId"), obj.get("eventType"))
            want_rows.add(tuple(scalar_text(v) if isinstance(v, (bool, dict, list)) else v for v in row))
        got = {tuple(x) for x in T.decode_topic_messages(spark, folder).collect()}
        assert {g[:2] for g in got} == {w[:2] for w in want_rows}, folder
        assert {tuple(x) for x in T.undecodable_messages(spark, folder).collect()} == want_bad, folder
        strings = {g[:2]: (g[2], g[3], g[4], g[10], g[11], g[12]) for g in got}
        numbers = {g[:2]: g[5:10] for g in got}
        for w in want_rows:
            assert numbers[w[:2]] == tuple(w[5:10]), w
            assert strings[w[:2]] == (w[2], w[3], w[4], w[10], w[11], w[12]), w


def _utc_date(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def _prefix(value, fmt):
    rx = (fmt.replace("yyyy", r"\d{4}").replace("MM", r"\d{2}").replace("dd", r"\d{2}")
          .replace("HH", r"\d{2}").replace("mm", r"\d{2}").replace("ss", r"\d{2}"))
    m = re.match(rx, value)
    if not m:
        return None
    py = fmt.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d").replace("HH", "%H").replace("mm", "%M")
    try:
        return dt.datetime.strptime(m.group(0), py)
    except ValueError:
        return None


def test_parse_dates_and_timestamps(spark, data_dir):
    for folder in folders(data_dir):
        settings = {r["variable_name"]: r for r in records(folder, "var_settings")}
        lat = latest(folder)
        dates = {(r[0], r[1]): r[3] for r in T.parse_date_variables(spark, folder).collect()}
        stamps = {(r[0], r[1]): r[3] for r in T.parse_timestamp_variables(spark, folder).collect()}
        for (inst, name), value in lat.items():
            s = settings.get(name)
            if s is None or s["variable_type"] not in ("date", "timestamp"):
                continue
            is_int = value is not None and re.fullmatch(r"-?[0-9]+", value) is not None
            if s["variable_type"] == "date":
                if is_int:
                    want = _utc_date(int(value))
                elif value is None:
                    want = None
                elif s["parse_format"]:
                    p = _prefix(value, s["parse_format"])
                    want = p.date() if p else None
                else:
                    p = _prefix(value, "yyyy-MM-dd")
                    want = p.date() if p else None
                assert dates[(inst, name)] == want, (inst, name, value)
            else:
                if is_int:
                    secs = int(int(value) / 1000) if int(value) >= 0 else -((-int(value)) // 1000)
                    want = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
                elif value is None:
                    want = None
                else:
                    want = _prefix(value, s["parse_format"]) if s["parse_format"] else None
                assert stamps[(inst, name)] == want, (inst, name, value)


def test_cast_latest_values_and_audit(spark, data_dir):
    for folder in folders(data_dir):
        settings = {r["variable_name"]: r for r in records(folder, "var_settings")}
        got = {(r["proc_inst_id_"], r["name_"]): r for r in T.cast_latest_values(spark, folder).collect()}
        lat = latest(folder)
        want_keys = {k for k in lat if k[1] in settings}
        assert set(got) == want_keys, folder
        for key in want_keys:
            value, r = lat[key], got[key]
            t = settings[key[1]]["variable_type"]
            t = "double" if t == "float" else (t if t in ("boolean", "integer", "long", "double", "date",
                                                           "timestamp") else "string")
            assert r["type"] == t
            filled = [c for c in ("as_boolean", "as_long", "as_double", "as_date", "as_timestamp", "as_text")
                      if r[c] is not None]
            assert len(filled) <= 1
            if t == "boolean":
                assert r["as_boolean"] == {"1": True, "true": True, "0": False, "false": False}.get(value)
            elif t in ("integer", "long"):
                try:
                    n = int(float(value)) if value is not None and re.fullmatch(r"\s*-?\d+(\.\d*)?\s*", value) else None
                except ValueError:
                    n = None
                if n is not None and (t == "integer" and abs(n) >= 2 ** 31 or abs(n) >= 2 ** 63):
                    n = None
                assert r["as_long"] == n, (key, value)
            elif t == "string":
                assert r["as_text"] == value
        audit = {r["name_"]: r for r in T.audit_casts(spark, folder).collect()}
        assert set(audit) == {k[1] for k in want_keys}
        for name, a in audit.items():
            rows_ = [(lat[k], got[k]) for k in want_keys if k[1] == name]
            n_values = sum(1 for v, _ in rows_ if v not in (None, ""))
            n_failed = sum(1 for v, r in rows_ if v not in (None, "") and all(
                r[c] is None for c in ("as_boolean", "as_long", "as_double", "as_date", "as_timestamp", "as_text")))
            assert (a["n_values"], a["n_failed"], a["cast_error"]) == (n_values, n_failed, n_failed > 0), name


def test_approximate_counts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = T.table_counts(spark, folder).collect()[0]
    approx = T.approx_table_counts(spark, folder).collect()[0]
    assert approx["n_rows"] == exact["n_rows"]
    for c in ("n_process_instances", "n_activity_instances", "n_variables"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c
    names = {}
    for r in updates(folder):
        names.setdefault(r["name_"], []).append(decoded(r))
    for r in T.approx_distinct_values(spark, folder).collect():
        vals = names[r["name_"]]
        distinct = len({v for v in vals if v is not None})
        assert r["n_updates"] == len(vals)
        assert abs(r["n_distinct"] - distinct) <= max(0.05 * distinct, 0), r["name_"]


def test_profile_event_log(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["kind"], r["name"]): r["type"] for r in T.profile_event_log(spark, folder).collect()}
    skip = {"name_", "var_type_", "rev_", "long_", "double_", "text_", "text2_", "timestamp_", "sequence_counter_",
            "variable_instance_id_", "source_", "proc_inst_id_"}
    cols = {c for c in pq.read_schema(f"{folder}/event_log.parquet").names if c not in skip}
    assert {n for k, n in got if k == "column"} == cols
    names = {r["name_"] for r in updates(folder) if r["name_"] != "null"
             and not r["name_"].startswith("_CORRELATION_ID_")}
    assert {n for k, n in got if k == "variable"} == names
    keys = set()
    for r in updates(folder):
        if r["name_"] in names:
            for k, v in (json_object(r["text2_"]) or {}).items():
                if not isinstance(v, (dict, list)):
                    keys.add(f"{r['name_']}_{k}")
    assert {n for k, n in got if k == "json_key"} == keys


@pytest.mark.parametrize("job", ["ingest_messages_batch", "ingest_messages_available_now"])
def test_ingest_matches_decoded_messages(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.01")
    want = 0
    for m in records(folder, "messages"):
        obj = json_object(m["value"], strict=False)
        if obj is not None and not blank(obj.get("processInstanceId")):
            want += 1
    out = getattr(T, job)(spark, folder)
    assert out.count() == want
    assert out.where("source_ IS NULL OR proc_inst_id_ IS NULL OR proc_inst_id_ IN ('', 'null')").count() == 0


def test_roots_on_process_history(spark, data_dir):
    from test_instances_history import _brute_roots
    for folder in folders(data_dir):
        pairs = [(r["proc_inst_id_"], r["super_process_instance_id_"]) for r in records(folder, "proc_hist")]
        got = {r[0]: (r[1], r[2]) for r in T.root_process_instances(spark, folder).collect()}
        assert got == _brute_roots(pairs), folder


def test_preview_replaces_its_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    first = T.result_preview(spark, folder)
    assert first.count() == 100
    again = T.result_preview(spark, folder)
    ids = [r["proc_inst_id_"] for r in again.collect()]
    assert len(ids) == 100 and sorted(ids) == sorted(
        r["proc_inst_id_"] for r in T.aggregate_process_instances(spark, folder).orderBy("proc_inst_id_").limit(100).collect())


def test_process_table_agrees_with_its_parts(spark, data_dir):
    for folder in folders(data_dir):
        wide = {r["proc_inst_id_"]: r for r in T.log_process_table(spark, folder).collect()}
        agg = {r["proc_inst_id_"]: r for r in T.aggregate_process_instances(spark, folder).collect()}
        assert set(wide) == set(agg), folder
        # The settings hash state_ (and keep it as text).
        for k, a in agg.items():
            state = hashlib.sha1(a["state_"].encode()).hexdigest()
            assert (wide[k]["state_"], wide[k]["duration_"]) == (state, a["duration_"]), k
        # Text variables are not cast, so they equal the latest values (names after renaming).
        lat = latest(folder)
        for (inst, name), value in lat.items():
            if name in ("ledger", "status_note", "claim_type") and inst in wide:
                assert wide[inst][name] == value, (inst, name)


def test_streamed_scoring_rows_equal_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    batch = T.prepare_scoring_rows(spark, folder)
    stream = T.stream_scoring_rows(spark, folder)
    assert stream.columns == batch.columns
    assert sorted(map(tuple, stream.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_activity_table_agrees_with_its_parts(spark, data_dir):
    for folder in folders(data_dir):
        wide = {(r["proc_inst_id_"], r["act_inst_id_"]): r for r in T.log_activity_table(spark, folder).collect()}
        agg = {(r["proc_inst_id_"], r["act_inst_id_"]): r for r in T.aggregate_activity_instances(spark, folder).collect()}
        assert set(wide) == set(agg), folder
        # The settings type start and end times as timestamps (whole seconds of the epoch milliseconds).
        def ts(ms):
            return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(ms / 1000))

        for k, a in agg.items():
            w = wide[k]
            assert (w["start_time_"], w["end_time_"], w["duration_"], w["activity_id_"]) == (
                ts(a["start_time_"]), ts(a["end_time_"]), a["duration_"], a["activity_id_"]), k


def test_outcome_model_beats_chance_on_held_out_instances(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    folder = os.path.join(data_dir, "sf0.1")
    scored = T.outcome_model_training(spark, folder)
    test = scored.where("split = 'test'")
    r = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                 F.avg("label").alias("pos")).collect()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(test)
    assert auc > 0.52
    assert r["acc"] >= max(r["pos"], 1 - r["pos"])
    assert scored.count() == T.aggregate_process_instances(spark, folder).count()


def test_ingested_fields_keep_json_text(spark, data_dir):
    from eventwide import schema as SC
    from eventwide.operators.events import normalized_name
    for folder in folders(data_dir):
        want = []
        for m in records(folder, "messages"):
            obj = json_object(m["value"], strict=False)
            if obj is None or blank(obj.get("processInstanceId")):
                continue
            fields = SC.TOPIC_FIELDS[m["topic"]]
            row = {}
            for f in SC.all_topic_fields():
                v = obj.get(f) if f in fields else None
                if isinstance(v, bool):
                    v = "true" if v else "false"
                elif isinstance(v, (dict, list)):
                    v = json.dumps(v, separators=(",", ":"))
                row.setdefault(normalized_name(f), v)
            row["source_"] = m["topic"]
            want.append(tuple(sorted(row.items())))
        got = [tuple(sorted(r.asDict().items())) for r in T.ingest_messages_batch(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr), folder
