"""Predict how many days payees take to cash a cheque."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from paytally import codes, tables
from paytally.learning.scores import error_table, report_errors
from paytally.operators.payments import filter_uncancelled
from paytally.scratch import materialize
from paytally.sources.warehouse import Replace, Warehouse

# One row per payee, plus a rollup row with a null id for the global median.
CLEARING_MODEL = tables.Table(
    "cheque_clearing_model",
    {"id_empleado": "bigint", "cheques": "bigint", "median_days": "double"},
)
ERRORS = error_table("cheque_clearing")

# Weight of the global median relative to a payee's own, as a pseudo-count of cheques.
_PRIOR_CHEQUES = 0.5


def predict_cheque_clearing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = date(2024, 8, 1),
) -> DataFrame:
    """Fit per-payee clearing times on cheques dated before `cutoff` and score the rest.

    Payees tend to be consistent, so the estimate is the payee's median delay, shrunk towards
    the global median when they have few cheques. The baseline is the global median.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    cheques = materialize(
        compute_clearing_times(
            warehouse.read(tables.CHEQUES), warehouse.read(tables.MOVEMENTS)
        )
    )
    # Delays are whole days, so the exact median only needs one counter per distinct delay.
    median_delays = (
        cheques.filter((col("fec_cheque") < cutoff) & isnotnull("actual_days"))
        .rollup("id_empleado")
        .agg(expr("count(*) AS cheques"), expr("median(actual_days) AS median_days"))
    )
    warehouse.publish(Replace(CLEARING_MODEL, median_delays))
    scored = predict_days(warehouse, cheques.filter(col("fec_cheque") >= cutoff))
    warehouse.publish(
        report_errors(ERRORS, scored, "actual_days", "predicted_days", "usual_days")
    )
    return scored.drop("usual_days")


def compute_clearing_times(cheques: DataFrame, movements: DataFrame) -> DataFrame:
    """Return uniquely numbered cheques with the days until they were first cashed, if known."""
    first_cashed_dates = (
        movements.filter(col("codigo").isin(*codes.CASHING_CODES))
        .groupBy(col("cheque").alias("num_cheque"))
        .agg(expr("min(fecha_val) AS cashed"))
    )
    return (
        filter_uncancelled(cheques)
        .groupBy("num_cheque")
        .agg(
            expr("count(*) AS uses"),
            expr("min(id_empleado) AS id_empleado"),
            expr("min(fec_cheque) AS fec_cheque"),
        )
        .filter("uses = 1 AND num_cheque IS NOT NULL AND fec_cheque IS NOT NULL")
        .join(first_cashed_dates, "num_cheque", "left")
        .selectExpr(
            "num_cheque",
            "id_empleado",
            "fec_cheque",
            "IF(cashed >= fec_cheque, datediff(cashed, fec_cheque), NULL) AS actual_days",
        )
    )


def predict_days(warehouse: Warehouse, cheques: DataFrame) -> DataFrame:
    """Add `predicted_days` from the published model, and the global median as `usual_days`."""
    median_delays = warehouse.read(CLEARING_MODEL)
    global_median = median_delays.filter("id_empleado IS NULL").agg(
        expr("nvl(max(median_days), 0D)")
    )
    smoothed_expr = f"""expm1((cheques * log1p(median_days) + {_PRIOR_CHEQUES}D * log1p(usual_days))
        / (cheques + {_PRIOR_CHEQUES}D))"""
    return (
        cheques.withColumn("usual_days", global_median.scalar())
        .join(median_delays.filter("id_empleado != 0"), "id_empleado", "left")
        .selectExpr(
            *cheques.columns,
            f"nvl({smoothed_expr}, usual_days) AS predicted_days",
            "usual_days",
        )
    )
