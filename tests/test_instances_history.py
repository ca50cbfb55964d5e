from __future__ import annotations

import random

import pytest

from eventwide.operators import events as E
from eventwide.operators.lineage import root_process_instances
from helpers import log, var
from conftest import rows


def _brute_roots(pairs):
    parents = {}
    ids = set()
    for child, parent in pairs:
        if child in (None, "", "null"):
            continue
        ids.add(child)
        if parent:
            parents[child] = min(parents.get(child, parent), parent)
    out = {}
    for x in ids:
        seen, cur, depth = [], x, 0
        while True:
            if cur in seen:
                cycle = seen[seen.index(cur):]
                out[x] = (min(cycle), None)
                break
            seen.append(cur)
            p = parents.get(cur)
            if p is None:
                out[x] = (cur, depth)
                break
            depth += 1
            if p not in ids:
                out[x] = (p, depth)
                break
            cur = p
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roots_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 60
    pairs = []
    for i in range(n):
        child = f"p{i:02d}"
        parent = rnd.choice([None, "", f"p{rnd.randrange(n):02d}", f"x{rnd.randrange(3)}"])
        pairs.append((child, parent))
        if rnd.random() < 0.1:
            pairs.append((child, f"p{rnd.randrange(n):02d}"))
    pairs += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("t1", "c2"), ("s", "s"), ("", "p01"), (None, "p02")]
    df = spark.createDataFrame(pairs, "proc_inst_id_ string, super_process_instance_id_ string")
    got = {r[0]: (r[1], r[2]) for r in root_process_instances(df).collect()}
    assert got == _brute_roots(pairs)


def test_sanitize_raises_on_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, b int")
    assert E.sanitize_columns(df).columns == ["a_b", "b"]
    with pytest.raises(E.ColumnCollisionError):
        E.sanitize_columns(spark.createDataFrame([(1, 2)], "`a b` int, A_b int"))


def test_filter_rows_requires_rows(spark):
    ev = log(spark, var("i1", "a", "x"))
    assert E.filter_rows(ev, "  ").count() == 1
    assert E.filter_rows(ev, "name_ = 'a'").count() == 1
    with pytest.raises(E.EmptyResultError):
        E.filter_rows(ev, "name_ = 'zzz'")


def test_remove_columns_protects_required(spark):
    ev = log(spark, var("i1", "a", "x"))
    out = E.remove_columns(ev, ["tenant_id_", "state_", "no_such_column_"])
    assert "tenant_id_" not in out.columns and "state_" in out.columns
