"""Validate and clean incoming sheets before loading."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from paytally import codes
from paytally.functions.conditions import first_matching_rule
from paytally.functions.parsing import PARSERS_BY_TYPE, to_dmy_date, to_pay_date
from paytally.functions.text import non_blank_sql, trim_whitespace
from paytally.operators import sheets as layouts
from paytally.operators.contractors import count_contractor_rows
from paytally.operators.joins import lookup
from paytally.operators.rosters import ROSTER_COLUMNS
from paytally.operators.statements import validate_daily_statements
from paytally.tables import EMPLOYEE_FIELDS, LINE_DATES

Reader = Callable[[str], Column]

# Parsers for all non-string roster and detail columns.
ROSTER_READERS = {
    name: PARSERS_BY_TYPE[dtype]
    for name, dtype in ROSTER_COLUMNS.items()
    if dtype != "string"
}
DETAIL_READERS = {**dict.fromkeys(LINE_DATES, to_dmy_date), "fec_pago": to_pay_date}

# These layouts are rejected for a wrong column count. Others only get a warning, with code 0.
_WIDTH_ERROR_CODES = {
    layouts.TRANSFERS: codes.BAD_TRANSFER_WIDTH,
    layouts.DAILY_STATEMENT: codes.BAD_STATEMENT_WIDTH,
}


def check_sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Return all layout violations as (`ruta`, `hoja`, `check_name`, `codigoerror`, `detail`)."""
    return (
        check_roster_headers(sheets)
        .unionByName(check_widths(sheets, *layouts.WORKBOOK_LAYOUTS))
        .unionByName(check_statement_headers(sheets))
        .unionByName(check_sheet_parity(sheets))
    )


def check_roster_headers(sheets: DataFrame) -> DataFrame:
    """Return one violation per personal or job position column missing from a roster."""
    required_headers = ["id_empleado", *EMPLOYEE_FIELDS]
    return check_required_headers(
        sheets, layouts.ROSTER, required_headers, ignore_case=True
    )


def check_required_headers(
    sheets: DataFrame,
    layout: layouts.Layout,
    required_headers: list[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Return one violation per required header missing from each sheet with this layout."""
    missing_headers = (
        layouts.filter_by_layout(sheets, layout)
        .select("ruta", "hoja")
        .distinct()
        .join(layouts.get_sheet_headers(sheets, layout, ignore_case), "ruta", "left")
        .withColumn("header", explode(layouts.find_missing_headers(required_headers)))
    )
    return _build_violations(
        missing_headers, "missing_column", codes.MISSING_COLUMN, detail="header"
    )


def check_widths(sheets: DataFrame, *layouts_to_check: layouts.Layout) -> DataFrame:
    """Return one violation per sheet of the given layouts with an unexpected column count."""
    layouts_with_widths = [layout for layout in layouts_to_check if layout.widths]
    rules = [
        (
            f"hoja = '{layout.sheet}' AND width NOT IN ({', '.join(map(str, layout.widths))})",
            _WIDTH_ERROR_CODES.get(layout, codes.ACCEPTED),
        )
        for layout in layouts_with_widths
    ]
    invalid_sheets = (
        layouts.compute_sheet_widths(
            layouts.filter_by_layout(sheets, *layouts_with_widths)
        )
        .withColumn("code", first_matching_rule(*rules))
        .filter("code IS NOT NULL")
    )
    return _build_violations(invalid_sheets, "width", "code", detail="width")


def check_statement_headers(sheets: DataFrame) -> DataFrame:
    """Return one violation per daily statement with a valid column count but invalid headers."""
    invalid_statements = validate_daily_statements(sheets).filter(
        f"codigoerror = {codes.BAD_STATEMENT_HEADER}"
    )
    return _build_violations(invalid_statements, "header", "codigoerror", detail="NULL")


def check_sheet_parity(sheets: DataFrame) -> DataFrame:
    """Return one violation per contractor file whose fees and totals sheets differ in row count."""
    mismatched_files = (
        count_contractor_rows(sheets, ["ruta"])
        .filter("fee_rows != total_rows")
        .withColumn("hoja", lit(layouts.CONTRACTOR_FEES.sheet))
    )
    counts_sql = "concat(fee_rows, '/', total_rows)"
    return _build_violations(
        mismatched_files, "row_count", codes.SHEET_MISMATCH, detail=counts_sql
    )


def find_empty_columns(sheets: DataFrame) -> DataFrame:
    """Return each workbook sheet's width, data row count and positions of columns with no data."""
    return (
        layouts.filter_by_layout(sheets, *layouts.WORKBOOK_LAYOUTS)
        .withColumn("is_data", layouts.is_data_row(*layouts.WORKBOOK_LAYOUTS))
        .selectExpr(
            "ruta", "hoja", "is_data", "posexplode_outer(celdas) AS (index, cell)"
        )
        .groupBy("ruta", "hoja", "index")
        .agg(
            expr("count_if(is_data) AS data_rows"),
            expr(f"bool_or(is_data AND {non_blank_sql('cell')} IS NOT NULL) AS filled"),
        )
        .groupBy("ruta", "hoja")
        .agg(
            expr("nvl(max(index) + 1, 0) AS width"),
            # Count each row once: it has either a cell at index 0 or, if empty, a null index.
            expr("sum(data_rows) FILTER (WHERE nvl(index, 0) = 0) AS data_rows"),
            expr(
                "sort_array(collect_list(IF(filled, NULL, index + 1))) AS empty_positions"
            ),
        )
    )


def drop_empty_columns(sheets: DataFrame, empty_columns: DataFrame) -> DataFrame:
    """Return each sheet's data rows without the columns reported by `find_empty_columns`."""
    data_rows = layouts.filter_data_rows(sheets, *layouts.WORKBOOK_LAYOUTS)
    filtered_cells_sql = "filter(celdas, (cell, index) -> NOT array_contains(empty_positions, index + 1))"
    return (
        lookup(data_rows, empty_columns, ["ruta", "hoja"], "inner")
        .withColumn("celdas", expr(filtered_cells_sql))
        .select(*sheets.columns)
    )


def parse_with_rejects(df: DataFrame, parsers: Mapping[str, Reader]) -> DataFrame:
    """Apply `parsers` by column, keeping raw values that parse to null in a `rejected` struct."""
    rejected_fields_sql = ", ".join(
        f"IF({name} IS NULL, raw_{name}, NULL) AS {name}" for name in parsers
    )
    return (
        df.selectExpr("*", *(f"{name} AS raw_{name}" for name in parsers))
        .withColumns({name: parse(name) for name, parse in parsers.items()})
        .selectExpr(*df.columns, f"struct({rejected_fields_sql}) AS rejected")
    )


def build_quarantine_rows(roster: DataFrame, detail: DataFrame) -> DataFrame:
    """Return one row per non-blank `rejected` value in the parsed roster rows and detail lines."""

    def unpivot_rejects(df: DataFrame, source: str, path: str) -> DataFrame:
        location_exprs = [
            f"'{source}' AS source",
            f"{path} AS ruta",
            "bigint(fila) AS fila",
            "ctrl_idx",
        ]
        return df.selectExpr(*location_exprs, "rejected.*").unpivot(
            ["source", "ruta", "fila", "ctrl_idx"], None, "campo", "raw_value"
        )

    return (
        unpivot_rejects(roster, "roster", path="ruta")
        .unionByName(unpivot_rejects(detail, "detail", path="''"))
        .withColumn("raw_value", trim_whitespace("raw_value"))
        .filter("raw_value != ''")
    )


def _build_violations(
    df: DataFrame, check_name: str, error_code: int | str, detail: str
) -> DataFrame:
    return df.selectExpr(
        "ruta",
        "hoja",
        f"'{check_name}' AS check_name",
        f"{error_code} AS codigoerror",
        f"CAST({detail} AS string) AS detail",
    )
