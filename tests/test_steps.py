from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventwide.functions.columns import register_sql_functions
from eventwide.operators import events as E
from helpers import log, var
from conftest import rows


def test_blank_to_null(spark):
    df = spark.createDataFrame([("", " ", 1), ("x", "", 2)], "a string, b string, n int")
    assert rows(E.blank_to_null(df, ["a"])) == sorted([(None, " ", 1), ("x", "", 2)], key=repr)
    assert rows(E.blank_to_null(df)) == sorted([(None, " ", 1), ("x", None, 2)], key=repr)


def test_apply_transforms_runs_user_steps_in_order(spark):
    df = spark.createDataFrame([("1",), ("0",), (None,)], "approved string")

    def double_label(d, column, output):
        return d.withColumn(output, F.concat(F.col(column), F.col(column)))

    out = E.apply_transforms(df, [(E.blank_to_null, {}), (double_label, {"column": "approved", "output": "x"}),
                                  lambda d: d.where(F.col("approved").isNotNull())])
    assert rows(out) == [("0", "00"), ("1", "11")]
    with pytest.raises(TypeError):
        E.apply_transforms(df, ["not a step"])


def test_sql_functions_usable_in_predicates(spark):
    register_sql_functions(spark)
    ev = log(spark, var("i1", "a", "x", ts="1700000000999"), var("i2", "a", "y", ts="12.5"))
    out = E.filter_rows(ev, "is_long(timestamp_) AND epoch_seconds(timestamp_) > 1600000000")
    assert [r["proc_inst_id_"] for r in out.collect()] == ["i1"]
