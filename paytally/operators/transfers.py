"""Transfer batches: file parsing, control totals, validation and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, nvl, struct

from paytally import codes
from paytally.functions.aggregates import money_sum
from paytally.functions.conditions import first_error_code, first_matching_rule
from paytally.operators.calendar import PERIOD_KEYS, explode_period_days
from paytally.operators.joins import lookup
from paytally.operators.ordering import number_rows
from paytally.operators.pairing import match_greedily
from paytally.operators.payments import conform_contractors
from paytally.operators.sheets import (
    FILE_ORDER,
    TRANSFERS,
    bind_by_position,
    filter_by_layout,
    compute_sheet_widths,
)
from paytally.scratch import materialize
from paytally.tables import MONEY, MONEY_SUM

NO_NOTE = "NO DESC"
DAYS_TO_SETTLE = 15

# Batches that match on these four control totals are treated as duplicates of the same file.
FINGERPRINT_COLUMNS = ["total_empleados", "total_monto", "total_no_emp", "monto_no_emp"]

# Transfer files have no header. The payee name is the last column, whether there are five or six.
_COLUMNS = {
    "id_empleado": (1, "bigint"),
    "num_cuenta": (2, "string"),
    "monto": (3, MONEY),
    "nota_desc": (4, "string"),
    "fifth": (5, "string"),
    "sixth": (6, "string"),
}


def parse_transfer_rows(sheets: DataFrame) -> DataFrame:
    """Parse transfer files, dropping rows without an account number."""
    return (
        bind_by_position(filter_by_layout(sheets, TRANSFERS), _COLUMNS)
        .filter("num_cuenta IS NOT NULL")
        .withColumns(
            {
                "monto": expr("nvl(monto, 0)"),
                "nota_desc": expr(f"nvl(nota_desc, '{NO_NOTE}')"),
            }
        )
        .drop("hoja", "ctrl_idx")
    )


def match_transfers(transfers: DataFrame, employees: DataFrame) -> DataFrame:
    """Set `is_employee`: whether the transfer goes to a currently active employee."""
    status = employees.select("id_empleado", "activo")
    return (
        transfers.join(status, "id_empleado", "left")
        .withColumn("is_employee", expr("activo IS TRUE"))
        .drop("activo")
    )


def compute_control_totals(matched_transfers: DataFrame, batch_col: str) -> DataFrame:
    """Count and sum employee and non-employee transfers per batch, and count distinct notes."""
    return matched_transfers.groupBy(batch_col).agg(
        expr("count_if(is_employee) AS total_empleados"),
        money_sum("IF(is_employee, monto, NULL)").alias("total_monto"),
        expr("count_if(NOT is_employee) AS total_no_emp"),
        money_sum("IF(is_employee, NULL, monto)").alias("monto_no_emp"),
        expr("count(DISTINCT nota_desc) AS total_descs"),
    )


def flag_repeated_batches(batches: DataFrame) -> DataFrame:
    """Link each duplicate to the first batch with its fingerprint, and flag the latest batch."""
    originals = batches.groupBy(*FINGERPRINT_COLUMNS).agg(
        expr("min(ctrl_id) AS original")
    )
    latest_id = batches.agg(F.max("ctrl_id")).scalar()
    return lookup(batches, originals, FINGERPRINT_COLUMNS).select(
        *batches.columns,
        expr("nullif(original, ctrl_id) AS repeats_ctrl_id"),
        (col("ctrl_id") == latest_id).alias("is_latest"),
    )


def describe_files(
    file_periods: DataFrame, sheets: DataFrame, matched_transfers: DataFrame
) -> DataFrame:
    """Add each file's `width` and transfer control totals to `file_periods`."""
    return (
        file_periods.join(
            compute_sheet_widths(filter_by_layout(sheets, TRANSFERS)).drop("hoja"),
            "ruta",
            "left",
        )
        .join(compute_control_totals(matched_transfers, "ruta"), "ruta", "left")
        .fillna(0, ["width", *FINGERPRINT_COLUMNS, "total_descs"])
    )


def summarize_batches(transfers: DataFrame) -> DataFrame:
    """Return the transfer count, total amount and highest transfer id per batch and period."""
    return transfers.groupBy("ctrl_id", *PERIOD_KEYS).agg(
        expr("count(*) AS transfers"),
        money_sum("monto").alias("amount"),
        expr("max(id) AS last_id"),
    )


def find_similar_batches(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Filter `summaries` to batches whose transfer count and amount match any of `files`."""
    file_totals = files.selectExpr(
        "total_empleados + total_no_emp AS transfers",
        "total_monto + monto_no_emp AS amount",
    )
    similar_batches = (
        summaries.groupBy("ctrl_id")
        .agg(expr("sum(transfers) AS transfers"), money_sum("amount").alias("amount"))
        .join(file_totals, file_totals.columns, "left_semi")
    )
    return summaries.join(similar_batches, "ctrl_id", "left_semi")


def check_transfer_files(
    files: DataFrame,
    runs_with_totals: DataFrame,
    summaries: DataFrame,
    candidate_transfers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Validate each file from `describe_files` independently and add its `codigoerror`.

    `runs_with_totals` are the live runs that have totals. `candidate_transfers` are the stored
    transfers of the batches from `find_similar_batches`, whose fingerprints depend on which
    employees are currently active. A file is accepted for a period that already has transfers only
    if the optional `is_straggler` column marks it as late-arriving.
    """
    known_fingerprints = (
        compute_control_totals(
            match_transfers(candidate_transfers, employees), "ctrl_id"
        )
        .selectExpr(*FINGERPRINT_COLUMNS, "true AS known_batch")
        .distinct()
    )
    payroll_periods = runs_with_totals.selectExpr(
        *PERIOD_KEYS, "true AS has_payroll"
    ).distinct()
    transferred_periods = summaries.selectExpr(
        *PERIOD_KEYS, "true AS transferred"
    ).distinct()
    is_late_arriving = (
        "is_straggler IS TRUE" if "is_straggler" in files.columns else "false"
    )
    error_code = first_error_code(
        ("has_payroll IS NULL", codes.PERIOD_WITHOUT_PAYROLL),
        (f"transferred AND NOT {is_late_arriving}", codes.PERIOD_ALREADY_TRANSFERRED),
        (f"width NOT IN {TRANSFERS.widths}", codes.BAD_TRANSFER_WIDTH),
        ("total_empleados > active_employees", codes.TOO_MANY_TRANSFERS),
        ("known_batch", codes.DUPLICATE_BATCH),
    )
    return (
        files.join(payroll_periods, PERIOD_KEYS, "left")
        .join(transferred_periods, PERIOD_KEYS, "left")
        .join(known_fingerprints, FINGERPRINT_COLUMNS, "left")
        .withColumn("active_employees", employees.agg(count_if("activo")).scalar())
        .select(*files.columns, error_code)
    )


def reject_duplicate_files(files: DataFrame) -> DataFrame:
    """Among valid files with the same fingerprint, reject all but the first by path."""
    originals = (
        files.filter("codigoerror = 0")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(expr("min(ruta) AS original"))
    )
    error_code = (
        f"IF(codigoerror = 0 AND original < ruta, {codes.DUPLICATE_BATCH}, codigoerror)"
    )
    return (
        lookup(files, originals, FINGERPRINT_COLUMNS)
        .withColumn("codigoerror", expr(error_code))
        .drop("original")
    )


def batch_transfers(
    matched_transfers: DataFrame, batches: DataFrame, first_id: int
) -> DataFrame:
    """Join transfers to their file's batch and assign sequential ids in file order."""
    rows = (
        matched_transfers.join(
            batches.select("ruta", "ctrl_id", "width", *PERIOD_KEYS, "real_quincena"),
            "ruta",
        )
        .withColumn("emp_nombre", expr("IF(width = 5, fifth, sixth)"))
        .drop("width", "fifth", "sixth")
    )
    return number_rows(rows, FILE_ORDER, "id", first_id)


def mark_paid_by_transfer(
    totals: DataFrame,
    fees: DataFrame,
    runs: DataFrame,
    transfers: DataFrame,
    employees: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Set `pago_trf` and the latest transfer's account (`referencia`) on totals and fees.

    A transfer flags its payee in all `runs` that have the same period as its batch.
    Employee rows are flagged only if the employee is active. Other rows keep their existing flag.
    """
    latest_accounts = (
        transfers.groupBy("id_empleado", *PERIOD_KEYS)
        .agg(expr("max_by(num_cuenta, id) AS account"))
        .join(runs, PERIOD_KEYS)
    )

    def mark_paid(payees: DataFrame, paid_accounts: DataFrame) -> DataFrame:
        join_keys = ["ctrl_idx", "id_empleado"]
        return (
            payees.join(paid_accounts.select(*join_keys, "account"), join_keys, "left")
            .withColumn("referencia", nvl("account", "referencia"))
            .drop("account")
            .withColumn("pago_trf", isnotnull("referencia"))
        )

    return (
        mark_paid(
            totals,
            latest_accounts.join(
                employees.filter("activo"), "id_empleado", "left_semi"
            ),
        ),
        mark_paid(conform_contractors(fees), latest_accounts).drop(
            "id_empleado", "fec_pago"
        ),
    )


def match_batch_debits(
    transfers: DataFrame, movements: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Match batches to settlement debits by amount, keeping unmatched rows from both sides.

    Batches are matched greedily in period and id order, each to the earliest unmatched debit from
    the start of its period until `DAYS_TO_SETTLE` days after its end. The duplicate of a batch
    stored twice but debited once is reported as `not_debited`. An unmatched debit is reported as
    `no_batch`, under the calendar period containing its date, if any. Debit rows are deduplicated.
    """
    batches = (
        transfers.groupBy("ctrl_id", *PERIOD_KEYS)
        .agg(money_sum("monto").alias("amount"))
        .join(calendar, PERIOD_KEYS, "left")
        .selectExpr(
            "ctrl_id",
            "struct(anio, quincena) AS period",
            "amount",
            "fecha_ini AS first_day",
            f"fecha_fin + {DAYS_TO_SETTLE} AS last_day",
        )
    )
    debits = (
        movements.filter(f"codigo = '{codes.BATCH_SETTLED}' AND cargo > 0")
        .selectExpr("movto", "fecha_op AS day", f"CAST(cargo AS {MONEY_SUM}) AS amount")
        .distinct()
    )
    status = first_matching_rule(
        ("ctrl_id IS NULL", "no_batch"),
        ("day IS NULL", "not_debited"),
        otherwise="settled",
    )
    period_by_day = (
        explode_period_days(calendar)
        .groupBy("day")
        .agg(F.min(struct(*PERIOD_KEYS)).alias("own"))
    )
    return (
        match_greedily(
            materialize(batches), ["period", "ctrl_id"], debits, ["movto"], "full"
        )
        .join(period_by_day, "day", "left")
        .withColumns({"period": nvl("period", "own"), "status": status})
        .selectExpr(
            "period.*",
            "amount AS monto",
            "ctrl_id",
            "movto",
            "day AS fecha_op",
            "status",
        )
    )
