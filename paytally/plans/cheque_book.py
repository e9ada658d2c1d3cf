"""Jobs that issue, import, track and audit cheques."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paytally import codes, tables
from paytally.operators import cheque_audits, cheques, payments, reissue
from paytally.operators.calendar import filter_through_period
from paytally.operators.ordering import next_free_number
from paytally.operators.runs import find_live_runs, filter_by_runs, collect_run_ids
from paytally.operators.sheet_checks import check_required_headers
from paytally.operators.sheets import CHEQUE_LISTING
from paytally.plans import file_loads
from paytally.plans.bookkeeping import FileChoice, read_incoming_sheets, append_warnings
from paytally.plans.deliveries import read_delivery
from paytally.plans.summaries import LatestChequeEvents
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.inbox import FILE_KINDS
from paytally.sources.warehouse import Append, Replace, Warehouse


class ChequeNumbersInUseError(ValueError):
    """Raised when the requested cheque number range contains an uncancelled cheque."""


def issue_cheques(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_number: int | None = None,
    year: int | None = None,
    periods: Sequence[str] | None = None,
    run_type: str | None = None,
    through: str | None = None,
    link_imported: bool = False,
) -> DataFrame:
    """Issue and return cheques for unbanked employees in live runs that have no cheques yet.

    Numbering starts at `first_number`, or after the highest existing number. If any number in the
    range is in use, `ChequeNumbersInUseError` is raised and nothing is issued. The `cheques_needed`
    table reports the count per run and period, with 0 for runs that need no cheques.

    With `link_imported`, imported cheques are linked to runs as in `link_imported_cheques`, and
    payments they already cover are excluded to avoid duplicate cheques.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = filter_through_period(
        find_live_runs(warehouse.read(tables.RUNS), year, periods, run_type), through
    )
    filter_unbanked = partial(
        payments.payees_without_bank, employees=warehouse.read(tables.EMPLOYEES)
    )
    if not link_imported:
        return _issue_cheques(warehouse, runs, filter_unbanked, first_number)
    imported_cheques = payments.filter_uncancelled(
        warehouse.read(tables.CHEQUES)
    ).filter("ctrl_idx IS NULL")
    links = materialize(
        cheque_audits.find_run_links(imported_cheques, _get_live_run_payees(warehouse))
    )
    already_paid = links.filter(f"link.source = '{payments.EMPLOYEE}'").selectExpr(
        "link.ctrl_idx", "id_empleado", "monto AS liquido"
    )
    revisions = warehouse.revise(
        tables.CHEQUES, links, partial(cheque_audits.with_runs, links=links)
    )
    return _issue_cheques(
        warehouse,
        runs,
        lambda payees: filter_unbanked(payees).join(
            already_paid, already_paid.columns, "anti"
        ),
        first_number,
        revisions,
    )


def issue_cheques_untransferred(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_number: int | None = None,
    year: int | None = None,
    periods: Sequence[str] | None = None,
    run_type: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Issue cheques as in `issue_cheques`, but for employees with no transfer for the period."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = filter_through_period(
        find_live_runs(warehouse.read(tables.RUNS), year, periods, run_type), through
    )
    transfers = warehouse.read(tables.TRANSFERS)
    return _issue_cheques(
        warehouse,
        runs,
        lambda payees: payments.find_payees_without_transfer(payees, transfers),
        first_number,
    )


def check_cheque_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_number: int = 10_000,
) -> DataFrame:
    """Count the cheques each live run needs and check for number conflicts before printing."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    amounts_due = payments.join_run_facts(
        warehouse.read(tables.TOTALS), find_live_runs(warehouse.read(tables.RUNS))
    )
    payees = payments.payees_without_bank(amounts_due, warehouse.read(tables.EMPLOYEES))
    return cheques.check_cheque_requests(
        payees, warehouse.read(tables.CHEQUES), first_number
    )


def import_cheques(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user: str | None = None,
    files: FileChoice = None,
    inbox: str | None = None,
) -> DataFrame:
    """Import and return new cheques from manual registers, without linking them to a run.

    Warnings are recorded for registers with the wrong column count and for incomplete rows.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    delivery = read_delivery(warehouse, codes.CHEQUE_REGISTER, files, inbox)
    load = file_loads.cheque_registers(warehouse, delivery.sheets)
    warehouse.publish(*delivery.changes(load, user))
    return load.rows.select(*cheques.IMPORTED_COLUMNS)


def clean_cheque_listings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Extract payee rows from printed listings, and warn about listings with no name column."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    sheets = read_incoming_sheets(
        warehouse, inbox, [FILE_KINDS[codes.CHEQUE_LISTING].folder]
    )
    header_violations = check_required_headers(
        sheets, CHEQUE_LISTING, [cheques.NAME_HEADER]
    )
    warehouse.publish(append_warnings(warehouse, header_violations))
    return cheques.clean_cheque_listings(sheets)


def update_cheque_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each cheque's status from its latest bank movement; return the old and new status.

    The update is incremental: it reads only movements written since the last update and writes
    only the months that change.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    events = LatestChequeEvents(warehouse)
    updated_cheques = cheques.with_event_state(
        warehouse.read(tables.CHEQUES), events.rows
    )
    events.publish_with(*file_loads.build_cheque_state_updates(warehouse, events.rows))
    return updated_cheques.select(
        "num_cheque", "ctrl_idx", "id_empleado", "previous_estado", "estado"
    )


def reissue_cheques(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date | None = None,
    stale_days: int = 180,
    first_number: int | None = None,
) -> DataFrame:
    """Reissue and list the payments whose cheques have all been returned or become stale.

    A cheque is stale if it is still outstanding more than `stale_days` after its date, as of `day`
    (default: today). Each listed payment has its cheques cancelled and, unless it has since been
    paid by transfer, gets a replacement dated `day` and numbered as in `issue_cheques`. The result
    is also appended to the `reissued_cheques` table. All changes are published atomically, and the
    job is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    day = day or date.today()
    existing_cheques = warehouse.read(tables.CHEQUES)
    events = LatestChequeEvents(warehouse)
    failed_payments = materialize(
        reissue.find_failed_payments(
            existing_cheques,
            reissue.drop_events_before_reissue(
                events.rows, warehouse.read(tables.REISSUES)
            ),
            find_live_runs(warehouse.read(tables.RUNS)),
            stale_before=day - timedelta(days=stale_days),
        )
    )
    start_number = (
        next_free_number(existing_cheques, "num_cheque")
        if first_number is None
        else first_number
    )
    reissues, cancellations = run_concurrently(
        spark,
        lambda: reissue.number_replacements(
            failed_payments, warehouse.read(tables.TRANSFERS), start_number
        ),
        lambda: warehouse.revise(
            tables.CHEQUES,
            reissue.filter_by_payments(
                payments.filter_uncancelled(existing_cheques), failed_payments
            ),
            partial(reissue.cancel_attempts, payments=failed_payments),
        ),
    )
    dated_reissues = reissues.withColumn("fec_cheque", lit(day))
    replacements = reissue.build_replacement_cheques(dated_reissues)
    if first_number is not None:
        _validate_range_available(
            existing_cheques, start_number, start_number + replacements.count() - 1
        )
    appends = (
        [Append(tables.CHEQUES, replacements), Append(tables.REISSUES, dated_reissues)]
        if cancellations
        else []
    )
    events.publish_with(*cancellations, *appends)
    return reissues


def outstanding_cheques(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return an ageing report of issued but uncashed cheques as of each month end."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return cheque_audits.summarize_outstanding_cheques(
        warehouse.read(tables.CHEQUES),
        warehouse.read(tables.MOVEMENTS),
        warehouse.read(tables.CALENDAR),
    )


def cheque_clearing_exceptions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List cashed cheques that were unknown, cancelled, altered, cashed early or already paid."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return cheque_audits.find_clearing_exceptions(
        warehouse.read(tables.CHEQUES), warehouse.read(tables.MOVEMENTS)
    )


def cheque_number_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit the cheque number sequence for gaps and duplicates."""
    return cheque_audits.find_number_gaps_and_duplicates(
        Warehouse(spark, data_dir, store_dir).read(tables.CHEQUES)
    )


def link_imported_cheques(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each imported cheque to the run it paid. Unlinked cheques are omitted from reports."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return cheque_audits.link_imported_cheques(
        warehouse.read(tables.CHEQUES), _get_live_run_payees(warehouse)
    )


def _get_live_run_payees(warehouse: Warehouse) -> DataFrame:
    payees = payments.union_payees(
        warehouse.read(tables.TOTALS), warehouse.read(tables.FEES)
    )
    return payments.join_run_facts(payees, find_live_runs(warehouse.read(tables.RUNS)))


def _issue_cheques(
    warehouse: Warehouse,
    runs: DataFrame,
    payee_filter: Callable[[DataFrame], DataFrame],
    first_number: int | None,
    revisions: Sequence[Append] = (),
) -> DataFrame:
    existing_cheques = warehouse.read(tables.CHEQUES)
    pending_run_ids = collect_run_ids(
        cheques.find_runs_without_cheques(runs, existing_cheques)
    )
    runs = filter_by_runs(runs, pending_run_ids)
    totals = filter_by_runs(warehouse.read(tables.TOTALS), pending_run_ids)
    payees = payee_filter(payments.join_run_facts(totals, runs))
    if first_number is None:
        new_cheques = cheques.number_cheques(
            payees, next_free_number(existing_cheques, "num_cheque")
        )
    else:
        new_cheques = cheques.number_cheques(payees, first_number)
        _validate_range_available(
            existing_cheques, first_number, first_number + new_cheques.count() - 1
        )
    written = warehouse.publish(
        *revisions,
        Append(tables.CHEQUES, new_cheques),
        Replace(tables.CHEQUES_NEEDED, cheques.count_cheques_needed(runs, new_cheques)),
    )
    return written[tables.CHEQUES].drop("fec_cheque", "ruta", "fila")


def _validate_range_available(
    existing_cheques: DataFrame, first: int, last: int
) -> None:
    conflicts = payments.filter_uncancelled(existing_cheques).filter(
        col("num_cheque").between(first, last)
    )
    first_conflict = conflicts.agg(F.min("num_cheque")).first()[0]
    if first_conflict is not None:
        raise ChequeNumbersInUseError(
            f"cheque {first_conflict} lies in the requested range {first} to {last}"
        )
