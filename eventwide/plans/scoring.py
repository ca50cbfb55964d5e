"""Outcome models that are saved with the features they were trained on, and applied to requests.

A saved model is a folder: ``model`` is the fitted Spark ML pipeline, ``features`` the typed list of its inputs, and
``report`` its log loss on the training rows beside that of always giving the share of positive ones.  Scoring
reads requests through the same list, so a missing or differently typed feature raises instead of shifting the model's inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.functions.values import SPARK_TYPES, typed_value
from eventwide.operators.events import c, select_prediction_columns
from eventwide.session import cut_lineage

log = logging.getLogger(__name__)

HASHED_FEATURES = 1 << 12
LABEL, PROBABILITY = "label", "probability"


@dataclass(frozen=True)
class Feature:
    """An input of a model: its name and type in the training table, and the field that requests send it in."""

    name: str
    type: str
    field: str
    parse_format: str | None = None


def request_features(requests: DataFrame, features: Sequence[Feature], keep: Sequence[str] = ()) -> DataFrame:
    """The features of each request under their training names and types, after the columns to ``keep``.

    Empty text and failed casts give NULL.  A field that the requests lack raises.
    """
    rows = select_prediction_columns(requests, [*keep, *(f.field for f in features)])
    text = [F.nullif(c(f.field).cast("string"), F.lit("")) for f in features]
    return rows.select(*[c(n) for n in keep], *[typed_value(t, f.type, f.parse_format).cast(SPARK_TYPES[f.type]).alias(f.name)
                                                for t, f in zip(text, features, strict=True)])


def check_features(rows: DataFrame, features: Sequence[Feature]) -> None:
    """Raise unless the rows have every feature with the type that the model was trained on."""
    found = dict(rows.dtypes)
    wrong = [f"{f.name} is {found.get(f.name, 'missing')}, not {SPARK_TYPES[f.type]}" for f in features if found.get(f.name) != SPARK_TYPES[f.type]]
    if wrong:
        raise ValueError(f"features differ from the training table: {'; '.join(wrong)}")


def _inputs(features: Sequence[Feature]) -> list[Column]:
    """Model inputs: numbers on a scale without extremes and the rest as categories; a missing value is one of its own."""
    out = []
    for i, f in enumerate(features):
        value = c(f.name)
        if f.type in ("string", "boolean"):
            out.append(F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("missing")).alias(f"f{i}"))
            continue
        number = F.unix_date(value) if f.type == "date" else F.unix_seconds(value) if f.type == "timestamp" else value
        number = F.nanvl(F.asinh(number.cast("double")), F.lit(None).cast("double"))
        out += [F.coalesce(number, F.lit(0.0)).alias(f"f{i}"), number.isNull().cast("string").alias(f"m{i}")]
    return out


def train_model(table: DataFrame, label: Column, features: Sequence[Feature], path: str) -> float:
    """Fit a logistic regression for ``label`` on the table's features, save it at ``path``, and return its log loss there.

    The fit starts from the share of positive rows and only improves on it.  Without rows it raises.
    """
    spark = table.sparkSession
    check_features(table, features)
    data = cut_lineage(table.select(F.coalesce(label, F.lit(False)).cast("double").alias(LABEL), *_inputs(features)))
    n, share = data.agg(F.count("*"), F.avg(LABEL)).first()
    if not n:
        raise ValueError("there are no rows to train on")
    names = [x for x in data.columns if x != LABEL]
    model = Pipeline(stages=[FeatureHasher(inputCols=names, outputCol="hashed", numFeatures=HASHED_FEATURES),
                             LogisticRegression(featuresCol="hashed", labelCol=LABEL, regParam=0.001)]).fit(data)
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([astuple(f) for f in features], "name string, type string, field string, parse_format string").coalesce(1).write.mode("overwrite").parquet(f"{path}/features")

    def loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-15)), F.lit(1e-15))
        return -F.avg(F.when(F.col(LABEL) == 1, F.log(p)).otherwise(F.log(1 - p)))

    report = model.transform(data).agg(F.count("*").alias("n_rows"), loss(vector_to_array("probability")[1]).alias("log_loss"), loss(F.lit(share)).alias("share_log_loss"))
    report.write.mode("overwrite").parquet(f"{path}/report")
    found = training_report(spark, path)
    log.info("trained on %d rows: log loss %.4f, %.4f for the constant share", *found)
    return found[1]


def training_report(spark: SparkSession, path: str) -> tuple[int, float, float]:
    """Rows, log loss and the constant share's log loss of a saved model."""
    return tuple(spark.read.parquet(f"{path}/report").first())


def saved_features(spark: SparkSession, path: str) -> list[Feature]:
    return [Feature(*r) for r in spark.read.parquet(f"{path}/features").collect()]


def apply_model(rows: DataFrame, path: str) -> DataFrame:
    """Rows with the features of a saved model, and the probability that each is positive.

    Each row is scored by itself, and missing or unseen values are inputs like others.
    """
    features = saved_features(rows.sparkSession, path)
    check_features(rows, features)
    scored = PipelineModel.load(f"{path}/model").transform(rows.select(F.struct("*").alias("_row"), *_inputs(features)))
    return scored.select("_row.*", vector_to_array("probability")[1].alias(PROBABILITY))
