"""Saved models: what they were trained on is what requests must send."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventwide.plans.scoring import Feature, apply_model, request_features, saved_features, train_model, training_report
from eventwide.session import work_folder
from helpers import log

FEATURES = (Feature("total", "double", "Total"), Feature("kind", "string", "Kind"), Feature("ok", "boolean", "Ok"), Feature("day", "date", "Day"))


@pytest.fixture(scope="module")
def model(spark):
    """Trained on made-up rows: glass claims complete, others do not, with a few exceptions."""
    rows = [(float(i % 50), "glass" if i % 2 else "theft", None if i % 5 == 0 else i % 3 == 0, dt.date(2024, 1, 1 + i % 28), (i % 2 == 1) != (i % 10 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "total double, kind string, ok boolean, day date, done boolean")
    path = work_folder(spark, "model")
    loss = train_model(table, F.col("done"), FEATURES, path)
    n, reported, constant = training_report(spark, path)
    assert (n, reported) == (400, loss) and loss < 0.7 * constant
    return path


def requests(spark, *rows):
    return spark.createDataFrame(rows, "id int, Total string, Kind string, Ok string, Day string")


def test_requests_are_scored_one_by_one(spark, model):
    sent = requests(spark, (1, "10", "glass", "yes", "2024-01-05"), (2, "10", "theft", "yes", "2024-01-05"), (3, "n/a", "", None, "2024-99-99"),
                    (4, "NaN", "never seen", "1", "9" * 30), (5, "1e308", "glass", "0", "-86400000"), (6, "10", "glass", "TRUE", "1704412800000"))
    found = {r["id"]: r for r in apply_model(request_features(sent, FEATURES, ["id"]), model).collect()}
    assert found[1]["probability"] > 0.5 > found[2]["probability"]
    assert found[1]["probability"] == found[6]["probability"]  # the same values, written differently
    assert tuple(found[3])[1:5] == (None, None, None, None)
    assert all(0 <= r["probability"] <= 1 for r in found.values())
    [alone] = apply_model(request_features(sent.where("id = 1"), FEATURES, ["id"]), model).collect()
    assert alone == found[1]


def test_other_features_than_the_trained_ones_raise(spark, model):
    assert saved_features(spark, model) == list(FEATURES)
    sent = requests(spark, (1, "10", "glass", "yes", "2024-01-05"))
    with pytest.raises(ValueError, match="missing"):
        request_features(sent.drop("Kind"), FEATURES, ["id"])
    typed = request_features(sent, FEATURES, ["id"])
    with pytest.raises(ValueError, match="ok is string, not boolean"):
        apply_model(typed.withColumn("ok", F.lit("yes")), model)
    with pytest.raises(ValueError, match="total is missing"):
        apply_model(typed.drop("total"), model)
    with pytest.raises(ValueError, match="no rows"):
        train_model(typed.limit(0), F.lit(True), FEATURES, model + "-none")
