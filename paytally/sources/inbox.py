"""Read the landing folder for pay office and bank files into staged sheets."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, expr, lit, nvl, when

from paytally import codes, tables
from paytally.functions.conditions import first_matching_rule
from paytally.operators import sheets as layouts
from paytally.operators.cheques import NAME_HEADER
from paytally.operators.joins import lookup
from paytally.operators.paths import IS_PAYROLL
from paytally.scratch import materialize
from paytally.sources.listing import (
    ALL_PATHS,
    SearchPaths,
    list_files,
    file_error_column,
)
from paytally.sources.text_files import scan_text_lines
from paytally.sources.workbooks import scan_workbooks

# Only detail workbooks have this column, which distinguishes them from rosters in the same folder.
_DETAIL_HEADER = "id_concepto"
_IS_TEXT = "endswith(lower(ruta), '.txt')"


class FileKind(NamedTuple):
    layout: layouts.Layout

    folder: str
    """The inbox subfolder where files of this kind are expected."""

    condition: str = "true"
    """A SQL predicate on `ruta` that distinguishes them from other files in that folder."""

    @property
    def place(self) -> str:
        return f"ruta LIKE '{self.folder}/%' AND {self.condition}"


FILE_KINDS = {
    codes.TRANSFER_FILE: FileKind(layouts.TRANSFERS, codes.TRANSFER_FILE),
    codes.CHEQUE_REGISTER: FileKind(layouts.CHEQUE_REGISTER, codes.CHEQUE_REGISTER),
    codes.CHEQUE_LISTING: FileKind(layouts.CHEQUE_LISTING, codes.CHEQUE_REGISTER),
    codes.DAILY_STATEMENT: FileKind(
        layouts.DAILY_STATEMENT, codes.DAILY_STATEMENT, f"NOT {_IS_TEXT}"
    ),
    codes.MONTHLY_STATEMENT: FileKind(
        layouts.MONTHLY_STATEMENT, codes.DAILY_STATEMENT, _IS_TEXT
    ),
}


class Inbox(NamedTuple):
    files: DataFrame
    """The path (`ruta`) of each selected file, readable or not."""

    sheets: DataFrame
    """The rows of those files in the `tables.SHEETS` schema, not yet assigned to runs."""

    unreadable: DataFrame
    """A warning for each selected file that is corrupt and each listed file that is unreadable."""


def read_inbox(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
    layout: layouts.Layout | None = None,
    ignore_names: bool = False,
    places: SearchPaths = ALL_PATHS,
) -> Inbox:
    """Read the files at `places`, opening only those that pass the optional `file_filter`.

    Unless `ignore_names` is set, a sheet named after a layout uses that layout. In a workbook
    without such a sheet, the first sheet uses `layout` if given, or else the layout inferred from
    its folder and headers.
    """
    listing_df = list_files(spark, folder, places)
    selected_df = file_filter(listing_df) if file_filter else listing_df
    is_text = expr(FILE_KINDS[codes.MONTHLY_STATEMENT].place)
    if layout is not None:
        listing_df = selected_df
        is_text = lit(layout == layouts.MONTHLY_STATEMENT)
    sheet_no = 1 if ignore_names else None
    workbooks = scan_workbooks(
        spark, folder, sheet_no, files=selected_df.filter(~is_text)
    )
    raw_df = (
        workbooks.rows.withColumn("hoja", lit("")) if ignore_names else workbooks.rows
    )
    sheets_df = _resolve_sheet_names(raw_df, layout)
    text_files_df = selected_df.filter(is_text & file_error_column(".txt").isNull())
    lines_df = scan_text_lines(spark, folder, "*", files=text_files_df).selectExpr(
        "ruta",
        f"'{layouts.MONTHLY_STATEMENT.sheet}' AS hoja",
        "line_no AS fila",
        "array(line) AS celdas",
    )
    unreadable_df = (
        listing_df.select(
            "ruta",
            when(is_text, file_error_column(".txt")).otherwise(
                file_error_column(".xlsx")
            ),
        )
        .toDF("ruta", "error")
        .dropna()
        .union(workbooks.unreadable)
        .distinct()
        .selectExpr(
            "ruta",
            "'unreadable' AS check_name",
            f"{codes.UNREADABLE_FILE} AS codigoerror",
            "error AS detail",
        )
    )
    return Inbox(
        selected_df.select("ruta"),
        tables.SHEETS.conform(
            sheets_df.select(*lines_df.columns).unionByName(lines_df)
        ),
        tables.WARNINGS.conform(unreadable_df),
    )


def _resolve_sheet_names(
    df: DataFrame, expected_layout: layouts.Layout | None
) -> DataFrame:
    def has_header(layout: layouts.Layout, name: str) -> Column:
        is_header_row = expr(f"sheet_no = 1 AND fila = {layout.header_row}")
        return bool_or(
            is_header_row
            & array_contains(layouts.parse_header_names(True), name.lower())
        )

    known_sheets = [
        layout.sheet for layout in (*layouts.WORKBOOK_LAYOUTS, layouts.DETAIL_LINES)
    ]
    file_flags_df = df.groupBy("ruta").agg(
        bool_or(col("hoja").isin(known_sheets)).alias("is_named"),
        has_header(layouts.DETAIL_LINES, _DETAIL_HEADER).alias("is_detail"),
        has_header(layouts.CHEQUE_LISTING, NAME_HEADER).alias("is_listing"),
    )
    inferred_name = first_matching_rule(
        (
            f"{FILE_KINDS[codes.CHEQUE_LISTING].place} AND is_listing",
            layouts.CHEQUE_LISTING.sheet,
        ),
        *((kind.place, kind.layout.sheet) for kind in FILE_KINDS.values()),
        (f"{IS_PAYROLL} AND is_detail", layouts.DETAIL_LINES.sheet),
        (IS_PAYROLL, layouts.ROSTER.sheet),
    )
    first_sheet_name = lit(expected_layout.sheet) if expected_layout else inferred_name
    sheet_name = nvl(
        when(expr("sheet_no = 1 AND NOT is_named"), first_sheet_name), "hoja"
    )
    return lookup(df, materialize(file_flags_df), ["ruta"], "inner").withColumn(
        "hoja", sheet_name
    )
