"""Parse bank statements (daily workbooks and monthly fixed-width text) into movements."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from paytally import codes
from paytally.functions.banking import (
    classify_movement,
    extract_cheque_number,
    extract_tagged,
    split_signed_amount,
)
from paytally.functions.conditions import first_error_code
from paytally.functions.parsing import to_bank_amount, to_iso_date, to_long
from paytally.functions.text import trim_whitespace_sql
from paytally.operators.joins import lookup
from paytally.operators.ordering import dense_block, with_earlier_max
from paytally.operators.sheets import (
    DAILY_STATEMENT,
    FILE_ORDER,
    MONTHLY_STATEMENT,
    bind_at_positions,
    filter_data_rows,
    parse_header_names,
    filter_by_layout,
)
from paytally.scratch import materialize

PLACEHOLDER_SALTS = 64

MOVEMENT_COLUMNS = [
    *FILE_ORDER,
    "fecha_op",
    "fecha_val",
    "movto",
    "codigo",
    "concepto",
    "cargo",
    "abono",
    "saldo",
    "cheque",
]
BENEFICIARY_COLUMNS = ["cuenta_pago", "nombre_benef"]
_DEBIT_CREDIT_COLUMNS = ["cargo", "abono"]

# Maps each daily statement header to its target column and type.
DAILY_HEADERS = {
    "NUMERO DE CUENTA": ("account", "string"),
    "FECHA DE OPERACION": ("fecha_op", "iso_date"),
    "FECHA DE APLICACION": ("fecha_val", "iso_date"),
    "CONCEPTO": ("concepto", "string"),
    "IMPORTE": ("importe", "bank_amount"),
    "SALDO": ("saldo", "bank_amount"),
    "MOVIMIENTO": ("movto", "bigint"),
}

# The fields of a line in a monthly statement, with their widths in characters.
MONTHLY_FIELD_WIDTHS = {
    "fecha_op": 11,
    "fecha_val": 11,
    "movto": 13,
    "codigo": 8,
    "concepto": 39,
    "cargo": 23,
    "abono": 23,
    "saldo": 23,
}

# Tags on the continuation lines of a payment.
ACCOUNT_TAG = "CUENTA:"
BENEFICIARY_TAG = "NOM BENEF:"
PURPOSE_TAG = "CONCEPTO:"


def validate_daily_statements(sheets: DataFrame) -> DataFrame:
    """Validate each daily statement's layout, returning `codigoerror` and column `positions`."""
    is_header = col("fila") == DAILY_STATEMENT.header_row
    positions_sql = ", ".join(
        f"int(nvl(max(array_position(headers, '{name}')), 0))" for name in DAILY_HEADERS
    )
    return (
        filter_by_layout(sheets, DAILY_STATEMENT)
        .withColumn("headers", when(is_header, parse_header_names()))
        .groupBy("ruta", "hoja")
        .agg(
            F.expr("max(size(celdas)) AS width"),
            F.expr(f"array({positions_sql}) AS positions"),
        )
        .select(
            "*",
            first_error_code(
                (f"width != {len(DAILY_HEADERS)}", codes.BAD_STATEMENT_WIDTH),
                ("array_contains(positions, 0)", codes.BAD_STATEMENT_HEADER),
            ),
        )
    )


def parse_daily_movements(
    sheets: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Parse the dated rows of valid daily statements, including `account` and signed `importe`.

    Pass the materialized result of `validate_daily_statements` as `files` to avoid recomputing it.
    """
    files = materialize(validate_daily_statements(sheets)) if files is None else files
    valid_files = files.filter("codigoerror = 0").select("ruta", "positions")
    rows = lookup(
        filter_data_rows(sheets, DAILY_STATEMENT), valid_files, ["ruta"], "inner"
    )
    return bind_at_positions(rows, dict(DAILY_HEADERS.values())).filter(
        "fecha_op IS NOT NULL"
    )


def normalize_daily_movements(movements: DataFrame) -> DataFrame:
    """Conform daily movements to the table schema, deriving debit, credit, code and cheque."""
    debit, credit = split_signed_amount(movements.importe)
    return movements.withColumns(
        {
            "cargo": debit,
            "abono": credit,
            "codigo": classify_movement(movements.concepto, movements.importe),
            "cheque": extract_cheque_number(movements.concepto),
        }
    ).select(*MOVEMENT_COLUMNS)


def split_fixed_width(
    lines: DataFrame, widths: Mapping[str, int] = MONTHLY_FIELD_WIDTHS
) -> DataFrame:
    """Replace the `line` column with its trimmed fixed-width fields."""
    starts = accumulate(widths.values(), initial=1)
    fields = (
        f"{trim_whitespace_sql(f'substring(line, {start}, {width})')} AS {name}"
        for (name, width), start in zip(widths.items(), starts)
    )
    return lines.selectExpr("* EXCEPT (line)", *fields)


def parse_monthly_lines(sheets: DataFrame) -> DataFrame:
    """Parse monthly statement lines. Blank movement numbers, debits and credits default to 0.

    A line with a `fecha_op` starts a movement. The others are banners or continuation lines, for
    which only `concepto` is read. `unreadable` holds the raw text of unparseable debits and credits.
    """
    lines = filter_by_layout(sheets, MONTHLY_STATEMENT).selectExpr(
        "ruta", "hoja", "fila", "nvl(get(celdas, 0), '') AS line"
    )
    blanks_as_zero = {
        name: F.expr(f"IF({name} = '', '0', {name})")
        for name in ("movto", "cargo", "abono")
    }
    parsers = {"fecha_val": to_iso_date, "movto": to_long}
    parsers |= dict.fromkeys(("cargo", "abono", "saldo"), to_bank_amount)
    is_start = isnotnull("fecha_op")
    errors_sql = ", ".join(
        f"IF({name} IS NULL, struct('{name}' AS campo, printed.{name} AS raw_value), NULL)"
        for name in _DEBIT_CREDIT_COLUMNS
    )
    return (
        split_fixed_width(lines)
        .withColumns(
            {
                "fecha_op": to_iso_date("fecha_op"),
                "printed": struct(*_DEBIT_CREDIT_COLUMNS),
                **blanks_as_zero,
            }
        )
        .withColumns(
            {name: when(is_start, parse(name)) for name, parse in parsers.items()}
        )
        .withColumn(
            "unreadable", when(is_start, F.expr(f"array_compact(array({errors_sql}))"))
        )
        .drop("printed")
    )


def extract_monthly_movements(lines: DataFrame) -> DataFrame:
    """Return the first line of each movement, with its signed `importe` and cheque number."""
    return lines.filter("fecha_op IS NOT NULL").withColumns(
        {
            "importe": F.expr("abono - cargo"),
            "cheque": extract_cheque_number(lines.concepto),
        }
    )


def assemble_movements(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """Enrich monthly `movements` with the account and beneficiary from their continuation `lines`.

    Lines are assigned to movements using only row numbers and tagged text. The work is partitioned
    into blocks, so a statement of any length is distributed across the cluster. Unparseable debits
    and credits default to 0.
    """
    continuation_text = when(isnull("fecha_op"), col("concepto"))
    marker_rows = lines.select(
        *FILE_ORDER,
        F.expr("IF(fecha_op IS NOT NULL, fila, NULL) AS opens"),
        extract_tagged(continuation_text, ACCOUNT_TAG).alias("account"),
        extract_tagged(continuation_text, BENEFICIARY_TAG).alias("beneficiary"),
        extract_tagged(continuation_text, PURPOSE_TAG).alias("purpose"),
    ).dropna(how="all", subset=["opens", "account", "beneficiary", "purpose"])

    def last_non_null_sql(expr: str) -> str:
        return f"max_by({expr}, fila) FILTER (WHERE {expr} IS NOT NULL)"

    tags = (
        with_earlier_max(marker_rows, ["ruta"], ["fila"], dense_block("fila"), "opens")
        .filter("opens IS NULL")
        .groupBy("ruta", "earlier_max")
        .agg(
            F.expr(f"{last_non_null_sql('account')} AS account"),
            F.expr(f"{last_non_null_sql('beneficiary')} AS beneficiary"),
            F.expr(
                f"{last_non_null_sql('nvl(purpose, beneficiary)')} AS beneficiary_or_purpose"
            ),
        )
        .withColumnRenamed("earlier_max", "fila")
    )
    is_payment_order = f"codigo = '{codes.PAYMENT_ORDER}'"
    is_interbank = f"codigo = '{codes.INTERBANK_PAYMENT}'"
    return (
        movements.fillna(0, _DEBIT_CREDIT_COLUMNS)
        .join(tags, FILE_ORDER, "left")
        .selectExpr(
            *MOVEMENT_COLUMNS,
            f"nvl(IF({is_payment_order} OR {is_interbank}, account, NULL), '') AS cuenta_pago",
            f"""nvl(CASE WHEN {is_payment_order} THEN beneficiary
            WHEN {is_interbank} THEN beneficiary_or_purpose END, '') AS nombre_benef""",
        )
    )


def find_unparseable_amounts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the file, row, column and raw text of each unparseable debit or credit in `stored`."""
    parse_errors = lines.selectExpr(*FILE_ORDER, "inline(unreadable)")
    return parse_errors.join(stored.select(*FILE_ORDER), FILE_ORDER)


def get_value_date_windows(movements: DataFrame) -> DataFrame:
    """Return each daily statement's date range, from its earliest to its latest value date."""
    return movements.groupBy("ruta").agg(
        F.expr("min(fecha_val) AS first_day"), F.expr("max(fecha_val) AS last_day")
    )


def get_month_windows(movements: DataFrame) -> DataFrame:
    """Return each monthly statement's date range: the calendar month of its last movement."""
    return movements.groupBy("ruta").agg(
        F.expr("trunc(max_by(fecha_op, fila), 'month') AS first_day"),
        F.expr("last_day(max_by(fecha_op, fila)) AS last_day"),
    )


def filter_new_movements(
    movements: DataFrame,
    stored: DataFrame,
    date_ranges: DataFrame,
    by_date: bool = False,
) -> DataFrame:
    """Drop movements whose number was already seen within their file's date range.

    Movements are deduplicated against `stored` and against earlier files, ordered by path or, with
    `by_date`, by start date and then path. The date range is needed because the bank reuses numbers
    after some months. Both sides are reduced to distinct numbers before the join, so a placeholder
    number on millions of rows costs one comparison per file and day. Any file may contain the
    placeholder 0, so that join key is salted by file to avoid skew.
    """
    sort_key = "concat(nvl(string(first_day), 'undated'), ruta)" if by_date else "ruta"
    incoming = lookup(movements, date_ranges, ["ruta"]) if by_date else movements
    first_occurrences = (
        incoming.selectExpr("movto", "fecha_val", f"{sort_key} AS turn")
        .unionByName(stored.selectExpr("movto", "fecha_val", "'' AS turn"))
        .groupBy(col("movto").alias("seen_movto"), "fecha_val")
        .agg(F.expr("min(turn) AS seen_in"))
        .withColumn("seen_salt", explode(sequence(lit(0), _salts("seen_movto") - 1)))
    )
    is_duplicate = F.expr(
        f"""seen_movto = movto AND seen_salt = salt AND seen_in < {sort_key}
           AND fecha_val BETWEEN first_day AND last_day"""
    )
    duplicates = (
        movements.select("ruta", "movto")
        .distinct()
        .join(date_ranges, "ruta")
        .withColumn("salt", pmod(F.hash("ruta"), _salts("movto")))
        .join(first_occurrences, is_duplicate, "left_semi")
    )
    return lookup(movements, duplicates, ["ruta", "movto"], "left_anti").select(
        *movements.columns
    )


def _salts(key_col: str) -> Column:
    return F.expr(f"IF({key_col} = 0, {PLACEHOLDER_SALTS}, 1)")


def reject_files_without_new_rows(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add `rows_loaded` to validated statements and reject those with no new rows."""
    error_code = (
        f"IF(codigoerror = 0 AND rows_loaded = 0, {codes.NO_NEW_RECORDS}, codigoerror)"
    )
    return with_rows_loaded(files, loaded).withColumn("codigoerror", F.expr(error_code))


def with_rows_loaded(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add `rows_loaded`: the number of rows in `loaded` from each file."""
    counts = loaded.groupBy("ruta").agg(F.expr("count(*) AS rows_loaded"))
    return files.join(counts, "ruta", "left").fillna({"rows_loaded": 0})
