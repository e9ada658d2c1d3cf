"""Parse and validate contractor workbooks, which have a fee and tax sheet and a totals sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally import codes
from paytally.functions.aggregates import first_row
from paytally.functions.conditions import first_error_code
from paytally.operators.joins import lookup, salted_join
from paytally.operators.sheets import (
    CONTRACTOR_FEES,
    CONTRACTOR_TOTALS,
    FILE_ORDER,
    Layout,
    bind_by_position,
    filter_data_rows,
    is_data_row,
    filter_by_layout,
)
from paytally.tables import MONEY

# These sheets have duplicate headers, so columns are bound by position.
_ID_COLUMN = {"identificador": (3, "string")}
_COLUMNS = {
    CONTRACTOR_FEES: {
        "unidad_administrativa": (1, "string"),
        "subprograma": (2, "string"),
        **_ID_COLUMN,
        "nombre_empleado": (4, "string"),
        "nombre_puesto": (5, "string"),
        "folio": (6, "bigint"),
        "fecha_pago": (7, "date"),
        "concepto_1_id": (8, "bigint"),
        "desc_concepto1": (9, "string"),
        "valor_concepto_1": (10, MONEY),
        "concepto_2_id": (11, "bigint"),
        "desc_concepto2": (12, "string"),
        "valor_concepto_2": (13, MONEY),
    },
    CONTRACTOR_TOTALS: {
        **_ID_COLUMN,
        "percepciones": (10, MONEY),
        "deducciones": (11, MONEY),
        "liquido": (12, MONEY),
    },
}


def get_run_sheets(sheets: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the contractor sheets of `runs`, assigning each whole file to its lowest run id."""
    file_runs = sheets.groupBy("ruta").agg(expr("min(ctrl_idx) AS ctrl_idx"))
    rows = filter_by_layout(sheets, *_COLUMNS).drop("ctrl_idx")
    return lookup(
        rows, file_runs.join(runs, "ctrl_idx", "left_semi"), ["ruta"], "inner"
    )


def join_contractor_sheets(sheets: DataFrame) -> DataFrame:
    """Build fee rows by joining each file's fee and totals sheets on the contractor id string."""
    fees, totals = (
        _parse_contractor_rows(sheets, layout).drop("hoja") for layout in _COLUMNS
    )
    joined = salted_join(
        fees.drop("fila"), totals, ["ctrl_idx", "ruta", "identificador"], "inner"
    )
    return joined.drop("ruta", "fila")


def count_contractor_rows(sheets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count each sheet's data rows with an id per group, as `fee_rows` and `total_rows`."""
    is_fee = f"hoja = '{CONTRACTOR_FEES.sheet}'"
    return (
        bind_by_position(filter_by_layout(sheets, *_COLUMNS), _ID_COLUMN)
        .withColumn(
            "counts", is_data_row(*_COLUMNS) & expr("identificador IS NOT NULL")
        )
        .groupBy(*group_keys)
        .agg(
            expr(f"count_if(counts AND {is_fee}) AS fee_rows"),
            expr(f"count_if(counts AND NOT {is_fee}) AS total_rows"),
            expr(f"bool_or({is_fee}) AS has_fee_sheet"),
        )
    )


def validate_contractor_files(runs: DataFrame, sheets: DataFrame) -> DataFrame:
    """Reject runs with no fee sheet (701) or a row count mismatch between a file's sheets (714)."""
    run_checks = (
        count_contractor_rows(sheets, ["ctrl_idx", "ruta"])
        .groupBy("ctrl_idx")
        .agg(
            expr("bool_or(has_fee_sheet) AS has_fee_sheet"),
            expr("bool_or(fee_rows != total_rows) AS unequal"),
        )
    )
    return runs.join(run_checks, "ctrl_idx", "left").select(
        "ctrl_idx",
        first_error_code(
            ("has_fee_sheet IS NOT TRUE", codes.MISSING_FILE),
            ("unequal", codes.SHEET_MISMATCH),
        ),
    )


def get_contractor_pay_dates(sheets: DataFrame) -> DataFrame:
    """Return each run's `fec_pago` from its first fee row, sorted by id string, then file order."""
    return (
        _parse_contractor_rows(sheets, CONTRACTOR_FEES)
        .groupBy("ctrl_idx")
        .agg(first_row(["fecha_pago"], ["identificador", *FILE_ORDER]).alias("first"))
        .selectExpr("ctrl_idx", "first.fecha_pago AS fec_pago")
    )


def _parse_contractor_rows(sheets: DataFrame, layout: Layout) -> DataFrame:
    rows = bind_by_position(filter_data_rows(sheets, layout), _COLUMNS[layout])
    return rows.filter("identificador IS NOT NULL")
