"""Predict the bank movement codes missing from daily statements."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    lower,
    nvl,
    regexp_replace,
    row_number,
    trim,
)

from paytally import tables
from paytally.scratch import materialize
from paytally.sources.warehouse import Replace, Warehouse

MODEL = "movement_code_model"
LABELS = tables.Table("movement_code_labels", {"label": "double", "codigo": "string"})
ACCURACY = tables.Table(
    "movement_code_accuracy",
    {"codigo": "string", "cases": "bigint", "accuracy": "double"},
)

_INPUT_COLUMNS = ["fecha_op", "movto", "concepto", "cargo", "abono", "codigo"]
_HASH_BUCKETS = 1 << 14
# Most hash buckets are empty, so the default smoothing of 1 would suppress rare codes.
_SMOOTHING = 1e-4


def learn_movement_codes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = date(2024, 8, 1),
) -> DataFrame:
    """Train on labelled movements before `cutoff` and predict codes for all other movements.

    The model is naive Bayes over description tokens, each paired with the debit or credit side.
    It trains in one pass, on distinct descriptions weighted by their counts.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    movements = warehouse.read(tables.MOVEMENTS).select(*_INPUT_COLUMNS)
    is_train = (col("codigo") != "") & (col("fecha_op") < cutoff)
    train_df = materialize(
        _with_normalized_description(movements.filter(is_train))
        .groupBy("side", "wording", "codigo")
        .count()
    )
    inference_df = movements.filter(~is_train)
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    label_index = row_number().over(Window.orderBy("codigo")) - 1.0
    labels = train_df.select("codigo").distinct().withColumn("label", label_index)
    classifier = NaiveBayes(weightCol="count", smoothing=_SMOOTHING)
    model_path = warehouse.new_output(MODEL)
    classifier.fit(_with_features(train_df.join(labels, "codigo"))).save(model_path)
    warehouse.publish(Replace(LABELS, labels), outputs={MODEL: model_path})

    scored = materialize(predict_codes(warehouse, inference_df))
    accuracy = (
        scored.filter("codigo != ''")
        .groupBy("codigo")
        .agg(
            expr("count(*) AS cases"), expr("avg(int(predicted = codigo)) AS accuracy")
        )
    )
    warehouse.publish(Replace(ACCURACY, accuracy))
    return scored


def predict_codes(warehouse: Warehouse, movements: DataFrame) -> DataFrame:
    """Add the `predicted` code and its `confidence` using the published model."""
    model = NaiveBayesModel.load(warehouse.output(MODEL))
    labels = warehouse.read(LABELS).selectExpr(
        "label AS prediction", "codigo AS predicted"
    )
    return (
        model.transform(_with_features(_with_normalized_description(movements)))
        .withColumn("confidence", array_max(vector_to_array("probability")))
        .join(labels, "prediction", "left")
        .select(*movements.columns, "predicted", "confidence")
    )


def _with_normalized_description(movements: DataFrame) -> DataFrame:
    """Add the debit/credit `side` and `wording`, the description as lowercase words and colons."""
    normalized = regexp_replace(lower(nvl("concepto", lit(""))), r"[^\p{L}:]+", " ")
    side_expr = (
        "CASE WHEN cargo > 0 THEN 'debit' WHEN abono > 0 THEN 'credit' ELSE 'none' END"
    )
    return movements.withColumns({"side": expr(side_expr), "wording": trim(normalized)})


def _with_features(df: DataFrame) -> DataFrame:
    terms = "transform(array_append(split(wording, ' '), wording), term -> concat(side, ' ', term))"
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(
        df.withColumn("terms", expr(f"array_append({terms}, side)"))
    )
