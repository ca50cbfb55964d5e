"""Training and scoring an outcome model on the process table with Spark ML.

The label is whether an instance completed.  Features are what is known
while an instance runs: the numeric and boolean variable columns, each
variable's revision, when the instance started, and which process it
belongs to.  Columns that only exist because an instance ended (duration,
end time, end activity, delete reason) are left out, so the model cannot
read the answer.  Instances are split into training and test sets by a hash
of their id, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventwide import schema as S
from eventwide.operators.events import c
from eventwide.session import cut_lineage

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.BooleanType)
TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)
# Columns that are only filled once an instance has ended.
OUTCOME_COLUMNS = {S.STATE, S.DURATION, S.END, "end_act_id_", "delete_reason_"}
CATEGORY = "proc_def_key_"


def feature_columns(table: DataFrame) -> list[str]:
    """Numeric, boolean and time columns that are known while an instance runs."""
    return [f.name for f in table.schema.fields
            if isinstance(f.dataType, NUMERIC + TIMES) and f.name not in OUTCOME_COLUMNS | {S.INSTANCE}]


def _as_number(table: DataFrame, name: str):
    dtype = table.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(c(name)).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_seconds(c(name).cast("timestamp")).cast("double")
    return c(name).cast("double")


def train_and_score(table: DataFrame, test_percent: int = 20, max_iter: int = 100) -> DataFrame:
    """Fit a logistic regression for completion on the training split; score every instance.

    Returns instance id, split, label, prediction and the predicted
    probability of completion.
    """
    feats = feature_columns(table)
    split = F.when(F.pmod(F.xxhash64(S.INSTANCE), F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train"))
    category = [c(CATEGORY).alias("category")] if CATEGORY in table.columns else [F.lit("(none)").alias("category")]
    data = table.select(
        S.INSTANCE, split.alias("split"),
        (F.col(S.STATE) == "COMPLETED").cast("double").alias("label"),
        *category,
        *[_as_number(table, n).alias(f"f{i}") for i, n in enumerate(feats)])
    inputs = [f"f{i}" for i in range(len(feats))]
    # A missing value counts as 0; a missing category is its own level.
    data = data.fillna(0.0, subset=inputs).fillna("(none)", subset=["category"])
    # Each fitted stage and the scoring read the rows again.
    data = cut_lineage(data)
    stages = [
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=inputs + ["category_vector"], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(maxIter=max_iter, regParam=0.001, featuresCol="features", labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(S.INSTANCE, "split", "label", "prediction",
                         vector_to_array("probability")[1].alias("p_completed"))
