"""Estimate the expected gross pay for a position."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expm1, expr, lit, percentile_approx

from paytally import codes, tables
from paytally.learning.scores import error_table, report_errors
from paytally.operators.payments import join_run_facts
from paytally.operators.runs import find_live_runs
from paytally.scratch import materialize
from paytally.sources.warehouse import Warehouse

MODEL = "expected_pay_model"
ERRORS = error_table("expected_pay")

POSITION_COLUMNS = ["id_nivel_salarial", "id_tipo_nomina", "id_puesto", "id_turno"]

# Pay scales rise over time, so sample weights decay with a two-month half-life.
_HALF_LIFE_DAYS = 60
_MAX_TENURE_YEARS = 60


def learn_expected_pay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Fit pay per position on regular runs before `cutoff` and score the holdout payments.

    Salary level, payroll type, job, shift and tenure have multiplicative effects on pay, so the
    model is log-linear. It is fitted to the median pay of each combination, so overtime and bonuses
    appear as residuals instead of biasing the fit. The baseline is the global median.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    regular_runs = find_live_runs(warehouse.read(tables.RUNS), run_type=codes.REGULAR)
    payments = with_position_features(
        join_run_facts(
            warehouse.read(tables.TOTALS).filter("percepciones IS NOT NULL"),
            regular_runs,
        ),
        warehouse.read(tables.EMPLOYEES),
    )
    train_df = payments.filter(col("run_pay_date") < cutoff)
    holdout_df = payments.filter(col("run_pay_date") >= cutoff)
    median, latest_date = train_df.agg(
        percentile_approx("percepciones", 0.5), F.max("run_pay_date")
    ).first()
    if median is None:
        scored = holdout_df.withColumn("expected", lit(0.0))
    else:
        model_path = warehouse.new_output(MODEL)
        _build_pipeline().fit(
            materialize(_aggregate_median_pay(train_df, latest_date))
        ).save(model_path)
        warehouse.publish(outputs={MODEL: model_path})
        scored = estimate_pay(warehouse, holdout_df)
    columns = ["ctrl_idx", "id_empleado", "percepciones", "expected"]
    scored = materialize(
        scored.selectExpr(*columns, "percepciones - expected AS residual")
    )
    warehouse.publish(
        report_errors(ERRORS, scored, "percepciones", "expected", f"({median or 0})")
    )
    return scored


def with_position_features(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the model's feature columns, encoding missing values as a separate category."""
    tenure_expr = "months_between(run_pay_date, fec_antiguedad) / 12"
    return (
        payments.join(
            employees.select("id_empleado", "fec_antiguedad", *POSITION_COLUMNS),
            "id_empleado",
            "left",
        )
        .withColumns(
            {
                name: expr(f"nvl(concat('code ', {name}), 'none')")
                for name in POSITION_COLUMNS
            }
        )
        .selectExpr(
            "*",
            f"least(greatest(floor({tenure_expr}), 0), {_MAX_TENURE_YEARS}) AS years",
            "int(fec_antiguedad IS NULL) AS years_unknown",
        )
    )


def estimate_pay(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Add the published model's `expected` gross pay to the output of `with_position_features`."""
    scored = PipelineModel.load(warehouse.output(MODEL)).transform(payments)
    return scored.select(*payments.columns, expm1("prediction").alias("expected"))


def _aggregate_median_pay(payments: DataFrame, latest_date: date) -> DataFrame:
    decay = F.pow(0.5, datediff(lit(latest_date), "run_pay_date") / _HALF_LIFE_DAYS)
    return (
        payments.groupBy(*POSITION_COLUMNS, "years", "years_unknown", "run_pay_date")
        .agg(
            expr("count(*) AS payments"),
            expr("percentile_approx(percepciones, 0.5, 100) AS pay"),
        )
        .withColumns(
            {
                "label": expr("log1p(greatest(pay, 0))"),
                "weight": decay * col("payments"),
            }
        )
        # Downweight reversals: their log is undefined and they say little about a position's pay.
        .withColumn("weight", expr("IF(pay > 0, weight, weight * 1e-6)"))
    )


def _build_pipeline() -> Pipeline:
    index_cols = [f"{name}_index" for name in POSITION_COLUMNS]
    one_hot_cols = [f"{name}_flags" for name in POSITION_COLUMNS]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=POSITION_COLUMNS, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, "years", "years_unknown"],
                outputCol="features",
            ),
            LinearRegression(weightCol="weight", regParam=1e-4),
        ]
    )
