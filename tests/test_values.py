from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventwide.functions.columns import as_long, epoch_seconds, is_long
from eventwide.functions.jsonfields import json_fields
from eventwide.functions.values import format_prefix_regex, to_date_value, to_double, to_timestamp_value, typed_value
from eventwide.operators import features as X


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).collect()[0]["x"]


def test_is_long_and_epoch_seconds(spark):
    cases = {"1700000000999": (True, 1700000000), "-1999": (True, -1), "12.5": (False, None),
             " 12": (False, None), "": (False, None), None: (False, None),
             "99999999999999999999": (False, None)}
    for text, (flag, seconds) in cases.items():
        assert one(spark, is_long, text) is flag, text
        assert one(spark, epoch_seconds, text) == seconds, text


def test_format_prefix_regex():
    assert format_prefix_regex("yyyy-MM") == r"^(\d{4}\-\d{2})"
    assert format_prefix_regex("yyyy-MM-dd HH:mm") == r"^(\d{4}\-\d{2}\-\d{2}\ \d{2}:\d{2})"


def test_dates(spark):
    assert one(spark, lambda c: to_date_value(c, "yyyy-MM"), "2025-03-17 08:00") == dt.date(2025, 3, 1)
    assert one(spark, lambda c: to_date_value(c, "yyyy-MM"), "1346191300000") == dt.date(2012, 8, 28)
    assert one(spark, lambda c: to_date_value(c, None), "2024-02-29T10:00") == dt.date(2024, 2, 29)
    assert one(spark, lambda c: to_date_value(c, None), "-86400001") == dt.date(1969, 12, 30)
    assert one(spark, lambda c: to_date_value(c, "yyyy-MM"), "March") is None


def test_timestamps(spark):
    got = one(spark, lambda c: to_timestamp_value(c, "yyyy-MM-dd HH:mm"), "2024-05-06 07:08:09.123")
    assert got == dt.datetime(2024, 5, 6, 7, 8)
    got = one(spark, lambda c: to_timestamp_value(c, "yyyy-MM-dd"), "1700000000999")
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert one(spark, lambda c: to_timestamp_value(c, "yyyy-MM-dd"), "not a date") is None


def test_timestamps_mean_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-05-06 07:08",)], "v string")
        out = df.select(F.unix_timestamp(to_timestamp_value(F.col("v"), "yyyy-MM-dd HH:mm")).alias("s"))
        assert out.collect()[0]["s"] == int(dt.datetime(2024, 5, 6, 7, 8, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_values(spark):
    assert one(spark, lambda c: typed_value(c, "boolean"), "1") is True
    assert one(spark, lambda c: typed_value(c, "boolean"), "false") is False
    assert one(spark, lambda c: typed_value(c, "boolean"), "Yes") is True and one(spark, lambda c: typed_value(c, "boolean"), "N") is False
    assert one(spark, lambda c: typed_value(c, "boolean"), "ja") is None
    assert one(spark, lambda c: typed_value(c, "long"), "-7.9") == -7
    assert one(spark, lambda c: typed_value(c, "integer"), "99999999999") is None
    assert one(spark, lambda c: typed_value(c, "double"), "n/a") is None


def test_json_fields(spark):
    # Made-up values, some deliberately malformed.
    df = spark.createDataFrame(
        [('{"a": 150.0, "b": "x", "c": null, "d": [1], "e": {"z": 1}, "f": true}',), ('{"a": 1, "a": 2}',),
         ("[1, 2]",), ("bad {",), ('"text"',), (None,), ('{"name": 1, "Name": 2}',)], "v string")
    got = [r["x"] for r in df.select(json_fields("v").alias("x")).collect()]
    first = {f["key"]: (f["scalar"], f["text"]) for f in got[0]}
    assert first == {"a": (True, "150.0"), "b": (True, "x"), "c": (True, None), "d": (False, None),
                     "e": (False, None), "f": (True, "true")}
    assert got[1:6] == [None, None, None, None, None]
    assert {f["key"] for f in got[6]} == {"name", "Name"}


def test_flatten_json_keys_of_other_case_share_a_column(spark):
    df = spark.createDataFrame([('{"name": "a", "Name": "b"}',)], "p string")
    out = X.flatten_json(df, [("p", "Name"), ("p", "name")])
    assert out.columns == ["p", "p_name"] and out.collect()[0]["p_name"] == "a"
    # A reader finds the column under either spelling, whichever the data holds.
    other = spark.createDataFrame([('{"Name": "b"}',)], "p string")
    assert X.flatten_json(other, [("p", "Name")]).select("p_name").collect()[0][0] == "b"
    assert X.flatten_json(df, [("p", "name")]).collect()[0]["p_name"] == "a"


def test_hash_is_plain_sha1_and_keeps_null(spark):
    df = spark.createDataFrame([("hello",), (None,), (" hello",)], "s string")
    got = [r["s"] for r in X.hash_columns(df, ["s", "missing"]).collect()]
    assert got[0] == "aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d"
    assert got[1] is None
    assert got[2] != got[0]


def test_audit_casts_keeps_failed_columns_raw(spark):
    df = spark.createDataFrame([("1", "x"), ("n/a", "2"), ("", "3")], "a string, b string")
    out = X.audit_casts(df, {"a": ("long", None), "b": ("long", None)})
    assert out.columns == ["a", "a_casted", "a_castresult", "b", "b_casted", "b_castresult"]
    got = [tuple(r) for r in out.select("a", "a_casted", "a_castresult").collect()]
    assert got == [("1", 1, ""), ("n/a", None, "CAST_ERROR?"), ("", None, "")]


def test_numbers_in_other_notations(spark):
    df = spark.createDataFrame([("+86400000",), ("12d",), ("123\n",), ("1.5",)], "v string")
    assert one(spark, as_long, "1.9999999999") == 1 and one(spark, as_long, "-1.9999999999") == -1
    got = df.select(to_date_value("v").cast("string"), to_double("v"), is_long("v")).collect()
    assert [tuple(r) for r in got] == [("1970-01-02", 86400000.0, False), (None, None, False), (None, 123.0, False), (None, 1.5, False)]
