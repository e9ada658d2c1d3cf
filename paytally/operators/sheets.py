"""Parse rows of string cells into typed columns.

All incoming files share one staging schema: `ruta` (file path), `hoja` (sheet name), `fila` (row
number), `ctrl_idx` (run id) and `celdas` (cells). The sheet name determines the layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from paytally.functions.parsing import PARSERS_BY_TYPE
from paytally.functions.text import non_blank_sql, trim_whitespace_sql


@dataclass(frozen=True)
class Layout:
    """A sheet type's name, first data row and allowed column counts, if constrained."""

    sheet: str
    first_data_row: int
    widths: tuple[int, ...] = ()

    @property
    def header_row(self) -> int:
        return self.first_data_row - 1


ROSTER = Layout("PLANTILLA", first_data_row=2)
CONTRACTOR_FEES = Layout("POSTNOMINA", first_data_row=11, widths=(20,))
CONTRACTOR_TOTALS = Layout("ANEXO I", first_data_row=11, widths=(17,))
TRANSFERS = Layout("DISPERSION", first_data_row=1, widths=(5, 6))
DAILY_STATEMENT = Layout("MOVIMIENTOS", first_data_row=2, widths=(7,))
MONTHLY_STATEMENT = Layout("TEXTO", first_data_row=1)
CHEQUE_REGISTER = Layout("CHEQUES", first_data_row=2, widths=(8,))
CHEQUE_LISTING = Layout("LISTADO", first_data_row=6)
DETAIL_LINES = Layout("DETALLE", first_data_row=2)

STATEMENT_LAYOUTS = (DAILY_STATEMENT, MONTHLY_STATEMENT)
WORKBOOK_LAYOUTS = (
    ROSTER,
    CONTRACTOR_FEES,
    CONTRACTOR_TOTALS,
    TRANSFERS,
    DAILY_STATEMENT,
    CHEQUE_REGISTER,
    CHEQUE_LISTING,
)

FILE_ORDER = ["ruta", "fila"]


def filter_by_layout(sheets: DataFrame, *layouts: Layout) -> DataFrame:
    """Return all rows of the sheets that match one of the given layouts."""
    return sheets.filter(
        f"hoja IN ({', '.join(repr(layout.sheet) for layout in layouts)})"
    )


def filter_data_rows(sheets: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the data rows for the given layouts, skipping banner and header rows."""
    return sheets.filter(is_data_row(*layouts))


def is_data_row(*layouts: Layout) -> Column:
    """Build a predicate matching rows below the banner and header in any of the given layouts."""
    predicates = (
        f"hoja = '{layout.sheet}' AND fila >= {layout.first_data_row}"
        for layout in layouts
    )
    return expr(" OR ".join(predicates))


def parse_header_names(ignore_case: bool = False) -> Column:
    """Return the trimmed cells of a header row, lowercased if `ignore_case` is set."""
    name_sql = (
        f"lower({trim_whitespace_sql('cell')})"
        if ignore_case
        else trim_whitespace_sql("cell")
    )
    return expr(f"transform(celdas, cell -> {name_sql})")


def get_sheet_headers(
    sheets: DataFrame, layout: Layout, ignore_case: bool = False
) -> DataFrame:
    """Return each file's `headers` for this layout, omitting files with no header row."""
    header_rows = sheets.filter(
        f"hoja = '{layout.sheet}' AND fila = {layout.header_row}"
    )
    return header_rows.select("ruta", parse_header_names(ignore_case).alias("headers"))


def find_missing_headers(required_headers: Iterable[str]) -> Column:
    """Return the required headers missing from the `headers` column, or all if it is null."""
    return expr(
        f"array_except(array({', '.join(map(repr, required_headers))}), nvl(headers, array()))"
    )


def compute_sheet_widths(sheets: DataFrame) -> DataFrame:
    """Compute each sheet's `width` as the number of cells in its longest row."""
    return sheets.groupBy("ruta", "hoja").agg(expr("max(size(celdas)) AS width"))


def bind_by_position(
    df: DataFrame, columns: Mapping[str, tuple[int, str]]
) -> DataFrame:
    """Extract typed columns from a mapping of column name to (1-based position, data type)."""
    cell_exprs = {
        name: f"get(celdas, {position - 1})" for name, (position, _) in columns.items()
    }
    return _read_cells(
        df, cell_exprs, {name: dtype for name, (_, dtype) in columns.items()}
    )


def bind_at_positions(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Extract typed columns using each row's `positions` array (1-based, or 0 if absent)."""
    cell_exprs = {
        name: f"get(celdas, positions[{index}] - 1)"
        for index, name in enumerate(column_types)
    }
    return _read_cells(df, cell_exprs, column_types).drop("positions")


def bind_by_header(
    df: DataFrame, headers: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Extract typed columns by name, using the leftmost match in each file's `headers`."""
    positions_sql = ", ".join(
        f"int(array_position(headers, '{name}'))" for name in column_types
    )
    positions_by_file = headers.selectExpr(
        "ruta", f"array({positions_sql}) AS positions"
    )
    return bind_at_positions(df.join(positions_by_file, "ruta", "left"), column_types)


def cast_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the given types. Unparseable values become null."""
    parsed_columns = {
        name: PARSERS_BY_TYPE[dtype](name)
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    return df.withColumns(parsed_columns) if parsed_columns else df


def _read_cells(
    df: DataFrame, cell_exprs: Mapping[str, str], column_types: Mapping[str, str]
) -> DataFrame:
    select_exprs = (
        f"{non_blank_sql(cell) if column_types[name] == 'string' else cell} AS {name}"
        for name, cell in cell_exprs.items()
    )
    return cast_to_schema(
        df.selectExpr("* EXCEPT (celdas)", *select_exprs), column_types
    )
