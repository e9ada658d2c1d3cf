"""Replace a live run with a corrected version."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nvl, xxhash64

from paytally import codes
from paytally.functions.conditions import first_error_code
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.totals import PAYEE_KEYS, get_run_pay_dates
from paytally.tables import MONEY_SUM, PAY_AMOUNTS


def compute_checksums(totals: DataFrame, detail: DataFrame) -> DataFrame:
    """Compute an input `checksum` per run with detail lines, ignoring run ids and row numbers."""
    hash_columns = [name for name in detail.columns if name not in ("ctrl_idx", "fila")]
    return (
        detail.select(
            "ctrl_idx", xxhash64(*sorted(hash_columns)).alias("hash"), lit(True)
        )
        .union(
            totals.select("ctrl_idx", xxhash64("id_empleado", *PAY_AMOUNTS), lit(False))
        )
        .toDF("ctrl_idx", "hash", "is_line")
        .groupBy("ctrl_idx")
        .agg(
            expr("sum(CAST(hash AS decimal(28))) AS checksum"),
            expr("any(is_line) AS lines"),
        )
        .filter("lines")
        .drop("lines")
    )


def validate_corrections(
    runs: DataFrame,
    totals: DataFrame,
    checksums: DataFrame,
    errors: DataFrame,
    live_runs: DataFrame,
) -> DataFrame:
    """Validate each run independently; return its `codigoerror`, new `fec_pago` and `checksum`.

    `errors` has an optional row per run with its roster's `lacks_column` and its `concept_fault`.
    """
    runs_by_pay_date = live_runs.groupBy(col("run_pay_date").alias("fec_pago")).agg(
        expr("min(ctrl_idx) AS first_holder"), expr("max(ctrl_idx) AS last_holder")
    )
    error_code = first_error_code(
        ("checksum IS NULL", codes.MISSING_FILE),
        ("lacks_column", codes.MISSING_COLUMN),
        ("has_roster IS NULL", codes.MISSING_FILE),
        ("first_holder != ctrl_idx OR last_holder != ctrl_idx", codes.REUSED_PAY_DATE),
        *(
            (f"concept_fault = {c}", c)
            for c in (codes.UNKNOWN_EARNING, codes.UNKNOWN_DEDUCTION)
        ),
    )
    return (
        runs.join(
            get_run_pay_dates(totals).selectExpr("*", "true AS has_roster"),
            "ctrl_idx",
            "left",
        )
        .join(checksums, "ctrl_idx", "left")
        .join(errors, "ctrl_idx", "left")
        .join(runs_by_pay_date, "fec_pago", "left")
        .select(
            "ctrl_idx", *PERIOD_KEYS, "run_type", error_code, "fec_pago", "checksum"
        )
    )


def get_replacement_run_id(new_ids: Mapping[int, int]) -> Column:
    """Map `ctrl_idx` to its replacement run id, or null if the run has no replacement."""
    map_entries = ", ".join(
        f"{old_id:d}L, {new_id:d}L" for old_id, new_id in new_ids.items()
    )
    return expr(
        f"try_element_at(CAST(map({map_entries}) AS map<bigint, bigint>), ctrl_idx)"
    )


def moved(rows: DataFrame, new_ids: Mapping[int, int]) -> DataFrame:
    """Reassign rows of replaced runs to their new run ids, leaving other rows unchanged."""
    return rows.withColumn("ctrl_idx", nvl(get_replacement_run_id(new_ids), "ctrl_idx"))


def build_registry_entries(corrected_runs: DataFrame, now: datetime) -> DataFrame:
    """Build registry rows for the runs accepted by `validate_corrections`."""
    return corrected_runs.selectExpr(
        "ctrl_idx",
        *PERIOD_KEYS,
        "run_type AS nombre_nomina",
        "true AS carga_completa",
        "fec_pago",
    ).withColumn("fin_carga", lit(now))


def get_stored_pay(totals: DataFrame) -> DataFrame:
    """Return the stored net pay, transfer flag and destination account per run and employee."""
    return totals.groupBy(*PAYEE_KEYS).agg(
        expr(f"CAST(sum(liquido) AS {MONEY_SUM}) AS old_liquido"),
        expr("any(pago_trf) AS pago_trf"),
        expr("max(referencia) AS referencia"),
    )


def with_transfer_flags(totals: DataFrame, stored_pay: DataFrame) -> DataFrame:
    """Add the transfer flag and account from `get_stored_pay` to the corrected totals."""
    return totals.join(stored_pay.drop("old_liquido"), PAYEE_KEYS, "left").fillna(
        {"pago_trf": False}
    )


def compute_pay_differences(totals: DataFrame, stored_pay: DataFrame) -> DataFrame:
    """Return old and new net pay and their difference per employee in either version of a run."""
    new_pay = totals.selectExpr(
        *PAYEE_KEYS, f"CAST(liquido AS {MONEY_SUM}) AS new_liquido"
    )
    return stored_pay.join(new_pay, PAYEE_KEYS, "full").selectExpr(
        *PAYEE_KEYS,
        "old_liquido",
        "new_liquido",
        f"CAST(nvl(new_liquido, 0) - nvl(old_liquido, 0) AS {MONEY_SUM}) AS difference",
    )
