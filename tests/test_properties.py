"""Property checks on random small logs against brute-force versions."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventwide.operators import variables as V
from eventwide.plans import jobs as J
from eventwide.plans.spec import Spec
from helpers import log, proc, var

KEYS = st.one_of(st.none(), st.sampled_from(["", "x", "NaN", "-3", "2", "10", "9", "2.5", "1e3"]))
VALUES = st.one_of(st.none(), st.sampled_from(["", " ", "a", "b", "B", "ä", "10", "9"]))
TYPES = st.sampled_from(["string", "double", "long", "json", None, "null"])


def number(x):
    try:
        f = float(x)
    except (TypeError, ValueError):
        return None
    return f if math.isfinite(f) else None


def brute_latest(events):
    groups = {}
    for e in events:
        if e["proc_inst_id_"] in (None, "", "null") or e["name_"] is None:
            continue
        groups.setdefault((e["proc_inst_id_"], e["name_"]), []).append(e)
    out = {}
    for key, rs in groups.items():
        def value(r):
            t = r["var_type_"]
            slot = "text_" if t in ("string", "null") else "long_" if t in ("boolean", "integer", "long", "date") \
                else "double_" if t == "double" else "text2_"
            return r.get(slot)

        def order(r):
            k = [number(r["timestamp_"]), number(r["sequence_counter_"]), number(r["rev_"])]
            v = value(r)
            return tuple((n is not None, n or 0.0) for n in k) + ((v is not None, v or ""),)

        good = [r for r in rs if value(r) not in (None, "")]
        newest = max(rs, key=lambda r: order(r) + ((r["var_type_"] is not None, r["var_type_"] or ""),))
        best = max(good, key=order) if good else None
        rev = number(newest["rev_"])
        out[key] = (value(best) if best else None, int(rev) if rev is not None else None, newest["var_type_"])
    return out


def updates(names):
    return st.builds(
        lambda inst, name, value, vtype, ts, seq, rev: var(inst, name, value, vtype=vtype, ts=ts, seq=seq, rev=rev),
        st.sampled_from(["i1", "i2", "", "null"]), st.sampled_from(names), VALUES, TYPES, KEYS, KEYS, KEYS)


update = updates(["a", "A", "b c", "d.e"])
# Names that stay distinct as columns (names differing only in case are refused by the wide table).
column_update = updates(["a", "b c", "d.e"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(update, min_size=1, max_size=25))
def test_latest_matches_brute_force(spark, events):
    got = {(r["proc_inst_id_"], r["name_"]): (r["value"], r["rev"], r["var_type_"])
           for r in V.latest_process_variables(log(spark, *events)).collect()}
    assert got == brute_latest(events)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(column_update, min_size=1, max_size=20), st.lists(st.sampled_from(["i1", "i2", "i3"]), max_size=4))
def test_process_table_has_one_row_per_instance(spark, events, completed):
    lifecycle = [proc(i, "COMPLETED" if n % 2 else "ACTIVE", seq=n) for n, i in enumerate(completed)]
    ev = log(spark, *(events + lifecycle))
    out = J.process_table(ev, Spec())
    ids = [r["proc_inst_id_"] for r in out.collect()]
    want = {e["proc_inst_id_"] for e in events + lifecycle if e["proc_inst_id_"] not in (None, "", "null")}
    assert sorted(ids) == sorted(want)
