"""Issue cheques, import manual registers, and track cheque state from bank movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    nullif,
    nvl,
    regexp_replace,
    sequence,
    transform,
    translate,
    trim,
)

from paytally import codes
from paytally.functions.parsing import is_number
from paytally.functions.text import non_blank, non_blank_sql, strip_accents
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.joins import lookup
from paytally.operators.ordering import dense_block, number_rows
from paytally.operators.payments import filter_uncancelled
from paytally.operators.sheets import (
    CHEQUE_LISTING,
    CHEQUE_REGISTER,
    FILE_ORDER,
    bind_by_position,
    filter_data_rows,
    get_sheet_headers,
)
from paytally.scratch import materialize
from paytally.tables import MONEY

NAME_HEADER = "NOMBRE DEL EMPLEADO"
IMPORTED_COLUMNS = [
    *FILE_ORDER,
    "fec_cheque",
    "id_empleado",
    "num_cheque",
    "num_poliza",
    "monto",
]
IS_RETURN = f"codigo IN {codes.RETURN_CODES}"

# Job titles that identify the signature rows of a printed listing.
_SIGNATURE_PATTERN = r"(?i)J\.U\.D\.|JEFE"

_REGISTER_COLUMNS = {
    "index": (1, "string"),
    "fec_cheque": (2, "iso_date"),
    "id_empleado": (3, "bigint"),
    "num_cheque": (4, "bigint"),
    "num_poliza": (5, "bigint"),
    "monto": (7, MONEY),
}


def find_runs_without_cheques(runs: DataFrame, cheques: DataFrame) -> DataFrame:
    """Return the runs that have no uncancelled cheques."""
    return runs.join(
        filter_uncancelled(cheques).select("ctrl_idx").distinct(),
        "ctrl_idx",
        "left_anti",
    )


def number_cheques(payees: DataFrame, first_number: int) -> DataFrame:
    """Create one net pay cheque per payee row, numbered consecutively by run and employee."""
    sort_keys = ["ctrl_idx", "id_empleado", "key_quincena"]
    payments = payees.selectExpr(
        *sort_keys, "liquido AS monto", "fec_pago AS fec_cheque"
    )
    return number_rows(payments, sort_keys, "num_cheque", first_number).selectExpr(
        "* EXCEPT (key_quincena)",
        "num_cheque AS num_poliza",
        "0L AS id_honorarios",
        f"'{codes.ISSUED}' AS estado",
    )


def count_cheques_needed(runs: DataFrame, payees: DataFrame) -> DataFrame:
    """Count the cheques needed per run (0 if it has no payees) and per period."""
    counts = payees.groupBy("ctrl_idx").agg(expr("count(*) AS needed"))
    return (
        runs.join(counts, "ctrl_idx", "left")
        .selectExpr("ctrl_idx", *PERIOD_KEYS, "nvl(needed, 0) AS needed")
        .withColumn(
            "needed_in_period", F.sum("needed").over(Window.partitionBy(*PERIOD_KEYS))
        )
    )


def check_cheque_requests(
    payees: DataFrame, cheques: DataFrame, first_number: int
) -> DataFrame:
    """Allocate a number range to each run with payees and count the numbers already in use."""
    cumulative_window = Window.orderBy("ctrl_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = (
        payees.groupBy("ctrl_idx")
        .agg(expr("count(*) AS needed"))
        .withColumn(
            "last_number", F.sum("needed").over(cumulative_window) + (first_number - 1)
        )
        .selectExpr(
            "ctrl_idx",
            "needed",
            "last_number - needed + 1 AS first_number",
            "last_number",
        )
    )
    blocks = sequence(dense_block("first_number"), dense_block("last_number"))
    uncancelled = filter_uncancelled(cheques)
    conflict_counts = (
        uncancelled.select("num_cheque", dense_block("num_cheque").alias("block"))
        .join(ranges.withColumn("block", explode(blocks)), "block")
        .filter("num_cheque BETWEEN first_number AND last_number")
        .groupBy("ctrl_idx")
        .agg(expr("count(DISTINCT num_cheque) AS numbers_used"))
    )
    return (
        ranges.join(conflict_counts, "ctrl_idx", "left")
        .join(
            uncancelled.selectExpr("ctrl_idx", "true AS has_cheques").distinct(),
            "ctrl_idx",
            "left",
        )
        .fillna({"numbers_used": 0, "has_cheques": False})
    )


def parse_register_rows(sheets: DataFrame) -> DataFrame:
    """Parse cheque register rows into typed columns. `is_numbered` flags a numeric index."""
    register_rows = bind_by_position(
        filter_data_rows(sheets, CHEQUE_REGISTER), _REGISTER_COLUMNS
    )
    return register_rows.withColumn("is_numbered", is_number("index"))


def extract_register_cheques(register_rows: DataFrame) -> DataFrame:
    """Return the register rows that have a numeric index and a date. Missing ids default to 0."""
    return (
        register_rows.filter("is_numbered AND fec_cheque IS NOT NULL")
        .fillna({"id_empleado": 0, "num_poliza": 0})
        .select(*IMPORTED_COLUMNS)
    )


def find_incomplete_cheques(register_rows: DataFrame) -> DataFrame:
    """Return warnings for skipped register rows with a numeric index or a date, but not both."""
    return register_rows.filter("is_numbered = (fec_cheque IS NULL)").selectExpr(
        "ruta",
        "hoja",
        "'incomplete_row' AS check_name",
        f"{codes.INCOMPLETE_CHEQUE} AS codigoerror",
        "CAST(fila AS string) AS detail",
    )


def filter_new_cheques(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop cheques whose date and number already exist, or appear in an earlier file by path."""
    dedup_keys = ["fec_cheque", "num_cheque"]
    first_seen = (
        incoming.select(*dedup_keys, "ruta")
        .unionByName(existing.selectExpr(*dedup_keys, "'' AS ruta"))
        .groupBy(*dedup_keys)
        .agg(expr("min(ruta) AS seen_in"))
    )
    return (
        lookup(incoming, first_seen, dedup_keys)
        .filter("seen_in IS NULL OR seen_in = ruta")
        .select(*incoming.columns)
    )


def clean_cheque_listings(sheets: DataFrame) -> DataFrame:
    """Extract the payee rows of printed listings, with sanitized, unique column names."""
    headers = (
        get_sheet_headers(sheets, CHEQUE_LISTING)
        .select(
            "ruta",
            array_position("headers", NAME_HEADER).cast("int").alias("name_position"),
            transform("headers", _build_column_name).alias("columnas"),
        )
        .filter("name_position > 0")
    )
    return (
        filter_data_rows(sheets, CHEQUE_LISTING)
        .join(materialize(headers), "ruta")
        .select(
            *FILE_ORDER,
            expr(f"{non_blank_sql('get(celdas, name_position - 1)')} AS nombre"),
            transform("celdas", non_blank).alias("celdas"),
            "columnas",
        )
        .filter(~col("nombre").rlike(_SIGNATURE_PATTERN))
    )


def extract_cheque_events(movements: DataFrame) -> DataFrame:
    """Select the movements that cash or return a cheque, adding `num_cheque` and `is_return`."""
    return movements.filter(
        f"cheque != 0 AND codigo IN {codes.CASHING_CODES + codes.RETURN_CODES}"
    ).selectExpr("*", "cheque AS num_cheque", f"{IS_RETURN} AS is_return")


def latest_event_agg() -> Column:
    """Build an aggregate for the latest event as a struct. Ties resolve to the return event."""
    return expr("max(struct(fecha_val, movto, is_return))")


def derive_state_from_event(event_col: str) -> Column:
    """Derive the cheque state from the struct column `event_col`; null if there is no event."""
    return expr(f"""CASE {event_col}.is_return WHEN true THEN '{codes.RETURNED}'
            WHEN false THEN '{codes.CASHED}' END""")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each `num_cheque`.

    Accepts the output of `extract_cheque_events` or earlier results of this function.
    """
    latest = events.groupBy("num_cheque").agg(latest_event_agg().alias("event"))
    return latest.select("num_cheque", "event.*")


def with_bank_state(cheques: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply `with_event_state` using the latest cheque events in `movements`."""
    return with_event_state(
        cheques, get_latest_events(extract_cheque_events(movements))
    )


def with_event_state(cheques: DataFrame, events: DataFrame) -> DataFrame:
    """Set `estado` from `get_latest_events` output, keeping the old state as `previous_estado`."""
    latest = events.selectExpr("num_cheque", "struct(is_return) AS event")
    return (
        lookup(cheques, latest, ["num_cheque"])
        .withColumns(
            {
                "previous_estado": col("estado"),
                "estado": nvl(derive_state_from_event("event"), "estado"),
            }
        )
        .drop("event")
    )


def update_cheque_status(cheques: DataFrame, events: DataFrame) -> DataFrame:
    """Update cheques from `get_latest_events` output, regardless of their current state."""
    return with_event_state(cheques, events).drop("previous_estado")


def _build_column_name(header: Column, index: Column) -> Column:
    normalized = trim(regexp_replace(lower(strip_accents(header)), "[^a-z0-9]+", " "))
    base_name = nvl(nullif(translate(normalized, " ", "_"), lit("")), lit("column"))
    return concat_ws("_", base_name, index + 1)
