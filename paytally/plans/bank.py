"""Jobs that load bank files: transfer batches and statements.

Each job reads the files not yet in the load log, from staging or an `inbox` folder, and publishes
their rows together with their log entries. Unreadable files are logged with code 700, and missing
files that were requested by name with code 701. Both are retried on the next load.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paytally import codes, tables
from paytally.operators import deposits, statements, transfers
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.payments import union_payees
from paytally.operators.runs import find_live_runs
from paytally.operators.sheets import FILE_ORDER
from paytally.plans import file_loads
from paytally.plans.bookkeeping import FileChoice
from paytally.plans.deliveries import Delivery, read_delivery
from paytally.plans.file_loads import FileLoad
from paytally.plans.reconciliation import (
    link_stored_deposits,
    stored_claims,
    totals_to_fund,
)
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Change, Replace, Warehouse

_LOAD_TYPES = (codes.TRANSFER_FILE, codes.DAILY_STATEMENT)


def load_bank_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    period: str | None = None,
    paid_period: str | None = None,
    user: str | None = None,
    file: str | None = None,
    load_type: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load and reconcile pending transfer files and daily statements; return per-file outcomes.

    `load_type` (Dispersion or EstadosCuenta) and `file` filter the files to load. For transfers,
    the period arguments behave as in `load_transfers`. Statements have no period of their own: they
    are logged under the given one and reconciled against that year's runs.
    """
    if load_type not in (None, *_LOAD_TYPES) or (file and not load_type):
        raise ValueError(f"load_type must be one of {', '.join(_LOAD_TYPES)}")
    warehouse = Warehouse(spark, data_dir, store_dir)
    deliveries = [
        read_delivery(warehouse, kind, [file] if file else None, inbox)
        for kind in ([load_type] if load_type else _LOAD_TYPES)
    ]

    def prepare_changes(delivery: Delivery) -> list[Change]:
        if delivery.kind == codes.TRANSFER_FILE:
            load = _load_batches(warehouse, delivery, year, period, paid_period)
            return delivery.changes(load, user, year, period)
        file_outcomes, new_movements = file_loads.get_new_daily_movements(
            warehouse, delivery.sheets
        )
        new_movements = materialize(tables.MOVEMENTS.conform(new_movements))
        amounts_due = materialize(deposits.amounts_due(totals_to_fund(warehouse, year)))
        link_changes, load = run_concurrently(
            spark,
            lambda: link_stored_deposits(
                warehouse, materialize(stored_claims(warehouse, amounts_due))
            ),
            lambda: file_loads.prepare_movement_load(
                warehouse, file_outcomes, _link_deposits(new_movements, amounts_due)
            ),
        )
        return [*link_changes, *delivery.changes(load, user, year, period)]

    changes = run_concurrently(
        spark, *(partial(prepare_changes, delivery) for delivery in deliveries)
    )
    outcomes = warehouse.publish(*chain.from_iterable(changes))[tables.FILE_LOG]
    return outcomes.select("ruta", "tipo_carga", "codigoerror", "rows_loaded")


def load_transfers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    period: str | None = None,
    paid_period: str | None = None,
    user: str | None = None,
    files: FileChoice = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load each transfer file as a batch with control totals, mark payees paid and return the rows.

    A period is loaded only once, so the files for all its pay offices must be loaded together. If
    one is unreadable, they all remain pending. Explicitly named `files` are loaded under `year` and
    `period`, if given; otherwise those arguments filter the files by path. Set `paid_period` when
    the transfers are late payments for an earlier period, to mark that period's payees instead.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    delivery = read_delivery(warehouse, codes.TRANSFER_FILE, files, inbox)
    load = _load_batches(warehouse, delivery, year, period, paid_period)
    warehouse.publish(*delivery.changes(load, user, year, period))
    return load.rows.select(
        *FILE_ORDER,
        "ctrl_id",
        *PERIOD_KEYS,
        "id_empleado",
        "num_cuenta",
        "monto",
        "nota_desc",
        "emp_nombre",
        "is_employee",
    )


def load_short_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user: str | None = None,
    files: FileChoice = None,
    inbox: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Load and return new movements from overlapping daily statements, and update cheque status.

    Files are processed in path order or, with `by_date`, in order of the earliest date they cover.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    delivery = read_delivery(warehouse, codes.DAILY_STATEMENT, files, inbox)
    load = file_loads.daily_statements(warehouse, delivery.sheets, by_date)
    warehouse.publish(*delivery.changes(load, user))
    return load.rows.select(*statements.MOVEMENT_COLUMNS)


def load_long_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user: str | None = None,
    files: FileChoice = None,
    inbox: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Load and return new movements from monthly statements, without updating cheque status.

    An unparseable debit or credit is stored as 0, and its raw text is saved to the `zeroed_amounts`
    table. `by_date` behaves as in `load_short_statement`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    delivery = read_delivery(warehouse, codes.MONTHLY_STATEMENT, files, inbox)
    load = file_loads.monthly_statements(warehouse, delivery.sheets, by_date)
    warehouse.publish(*delivery.changes(load, user))
    return load.rows.select(
        *statements.MOVEMENT_COLUMNS, *statements.BENEFICIARY_COLUMNS
    )


def reconcile_incoming_statements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user: str | None = None,
    files: FileChoice = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load daily statements, linking deposits to runs before writing, and return the deposits.

    Only new movements are matched, which avoids rewriting the stored ones.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    delivery = read_delivery(warehouse, codes.DAILY_STATEMENT, files, inbox)
    file_outcomes, new_movements = file_loads.get_new_daily_movements(
        warehouse, delivery.sheets
    )
    new_movements = materialize(tables.MOVEMENTS.conform(new_movements))
    linked_movements = _link_deposits(
        new_movements, deposits.amounts_due(totals_to_fund(warehouse))
    )
    load = file_loads.prepare_movement_load(warehouse, file_outcomes, linked_movements)
    warehouse.publish(*delivery.changes(load, user))
    return load.rows.filter(f"{deposits.IS_DEPOSIT} AND abono > 0").select(
        *FILE_ORDER, *deposits.DEPOSIT, "ctrl_idx", "nombre_nomina"
    )


def mark_paid_by_transfer(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute the paid-by-transfer flag and destination account for employees and contractors."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    null_reference = {"referencia": lit(None).cast("string")}
    totals, fees = transfers.mark_paid_by_transfer(
        warehouse.read_as_stored(tables.TOTALS).withColumns(null_reference),
        warehouse.read_as_stored(tables.FEES).withColumns(null_reference),
        find_live_runs(warehouse.read(tables.RUNS)),
        warehouse.read(tables.TRANSFERS),
        warehouse.read(tables.EMPLOYEES),
    )
    written = warehouse.publish(
        Replace(tables.TOTALS, totals), Replace(tables.FEES, fees)
    )
    columns = ["ctrl_idx", "id_empleado", "liquido", "pago_trf", "referencia"]
    return union_payees(written[tables.TOTALS], written[tables.FEES], columns)


def transfer_control_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute the control totals of every stored batch and flag duplicate batches."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    matched = transfers.match_transfers(
        warehouse.read(tables.TRANSFERS), warehouse.read(tables.EMPLOYEES)
    )
    return transfers.flag_repeated_batches(
        materialize(transfers.compute_control_totals(matched, "ctrl_id"))
    )


def _link_deposits(movements: DataFrame, amounts_due: DataFrame) -> DataFrame:
    candidate_matches = deposits.claims(
        amounts_due, deposits.unlinked_deposits(movements)
    )
    return deposits.match_deposits(movements, candidate_matches)


def _load_batches(
    warehouse: Warehouse,
    delivery: Delivery,
    year: int | None,
    period: str | None,
    paid: str | None,
) -> FileLoad:
    periods = delivery.periods(year, period).withColumn(
        "real_quincena", lit(paid).cast("string")
    )
    return file_loads.prepare_transfer_load(warehouse, delivery.sheets, periods)
