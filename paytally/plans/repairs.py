"""Jobs that repair live payroll runs from corrected files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from paytally import codes, tables
from paytally.operators import cancellation, details, repair
from paytally.operators.ordering import next_free_number
from paytally.operators.rosters import HAS_ROSTER, Rosters
from paytally.operators.runs import (
    LIVE,
    find_live_runs,
    filter_by_runs,
    collect_run_ids,
)
from paytally.operators.totals import build_totals
from paytally.plans.bookkeeping import log_run_outcomes
from paytally.plans.run_changes import (
    DETAILS_STEP,
    TOTALS_STEP,
    build_detail_changes,
    assign_surrogate_keys,
)
from paytally.plans.run_input import (
    RunChoice,
    select_runs,
    find_input,
    get_explicit_run_key,
)
from paytally.plans.summaries import get_next_sequence_value
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Change, Warehouse

REPAIR_STEP = "repair"

# A new run id must be unused in all of these tables, or orphaned rows would become live with it.
_TABLES_REFERENCING_RUNS = (
    tables.RUNS,
    tables.TOTALS,
    tables.FEES,
    tables.DETAIL,
    tables.CHEQUES,
    tables.MOVEMENTS,
)


def repair_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Replace live runs with corrected ones, and return each employee's net pay difference.

    Runs are selected by id, or by year, period and type. Their rosters and detail lines are read
    from staging, or from the given `files` in each run's `inbox` folder. See `replace_runs`.
    """
    if not (choice.get("runs") or get_explicit_run_key(choice)):
        raise ValueError("name the runs to repair, by id or by year, period and type")
    if choice.get("inbox") and not choice.get("files"):
        raise ValueError(
            "name the corrected files, since the inbox may still hold the first ones"
        )
    warehouse = Warehouse(spark, data_dir, store_dir)
    run_input = find_input(
        warehouse, select_runs(warehouse, LIVE, choice).filter(HAS_ROSTER), choice
    )
    rosters = Rosters(run_input.sheets, run_input.runs)
    roster = rosters.rows(tables.PAY_AMOUNTS)
    roster_files = rosters.check_required_columns(tables.PAY_AMOUNTS)
    return replace_runs(
        warehouse,
        run_input.runs,
        roster,
        run_input.detail(warehouse),
        strict,
        roster_files,
    )


def replace_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    roster: DataFrame,
    detail: DataFrame,
    strict: bool = False,
    roster_files: DataFrame | None = None,
) -> DataFrame:
    """Validate the corrected roster and lines of the live `runs`, and replace the runs that pass.

    A new live run inherits the old run's period, type, cheques, deposit links and transfer flags,
    to prevent duplicate payments. The old run is cancelled but keeps its rows, and the employee
    master is unchanged. With `strict`, unknown concepts reject a run; otherwise they are added to
    the catalog.

    Returns one row per employee in either version of an accepted run, and one row with only the
    error code per rejected run. All changes are published atomically. A run created by a repair is
    skipped unless it receives different input, so retries are idempotent.
    """
    totals = materialize(build_totals(roster, detail, runs))
    outcomes = materialize(
        _validate_corrected_runs(warehouse, runs, totals, detail, strict, roster_files)
    )
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    used_ids = reduce(
        DataFrame.union,
        (
            warehouse.read(table).select("ctrl_idx")
            for table in _TABLES_REFERENCING_RUNS
        ),
    )
    new_ids = {
        old_id: new_id
        for new_id, old_id in enumerate(
            accepted_ids, next_free_number(used_ids, "ctrl_idx")
        )
    }

    totals = filter_by_runs(totals, accepted_ids)
    stored_pay = repair.get_stored_pay(
        filter_by_runs(warehouse.read(tables.TOTALS), accepted_ids)
    )
    corrected_runs = filter_by_runs(outcomes, accepted_ids)
    log_entries = outcomes.selectExpr(f"'{REPAIR_STEP}' AS step", "*").union(
        repair.moved(corrected_runs, new_ids).select(
            explode(lit([TOTALS_STEP, DETAILS_STEP])), "*"
        )
    )
    changes = []
    if accepted_ids:
        flagged_totals = repair.with_transfer_flags(totals, stored_pay)
        changes = _build_replacement_changes(
            warehouse,
            corrected_runs,
            flagged_totals,
            filter_by_runs(detail, accepted_ids),
            new_ids,
        )
    warehouse.publish(*changes, log_run_outcomes(warehouse, log_entries))
    return outcomes.select(
        "ctrl_idx",
        "codigoerror",
        repair.get_replacement_run_id(new_ids).alias("new_ctrl_idx"),
    ).join(repair.compute_pay_differences(totals, stored_pay), "ctrl_idx", "left")


def _validate_corrected_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    totals: DataFrame,
    detail: DataFrame,
    strict: bool,
    roster_files: DataFrame | None,
) -> DataFrame:
    if roster_files is None:
        roster_files = runs.selectExpr("ctrl_idx", "false AS lacks_column")
    concept_errors = details.find_concept_errors(
        detail.filter(lit(strict)), warehouse.read(tables.CONCEPTS)
    )
    outcomes = repair.validate_corrections(
        runs,
        totals,
        repair.compute_checksums(totals, detail),
        roster_files.join(concept_errors, "ctrl_idx", "left"),
        find_live_runs(warehouse.read(tables.RUNS)),
    )
    previous_repairs = warehouse.read(tables.REPAIRS).selectExpr(
        "new_ctrl_idx", "checksum AS made_from"
    )
    has_no_new_input = f"checksum = made_from OR codigoerror = {codes.MISSING_FILE}"
    return outcomes.join(
        previous_repairs,
        expr(f"ctrl_idx = new_ctrl_idx AND ({has_no_new_input})"),
        "anti",
    )


def _build_replacement_changes(
    warehouse: Warehouse,
    corrected_runs: DataFrame,
    totals: DataFrame,
    detail: DataFrame,
    new_ids: Mapping[int, int],
) -> list[Change]:
    remap_run_ids = partial(repair.moved, new_ids=new_ids)
    old_ids = list(new_ids)
    now = datetime.now(UTC)

    def build_payroll_changes() -> list[Change]:
        keyed_totals = assign_surrogate_keys(warehouse, remap_run_ids(totals))
        next_row_number = get_next_sequence_value(warehouse, tables.DETAIL, "fila")
        row_offset = next_row_number - detail.agg(F.min("fila")).first()[0]
        lines = remap_run_ids(detail).withColumn("fila", col("fila") + row_offset)
        registry = cancellation.cancel(
            warehouse.read_as_stored(tables.RUNS), old_ids, codes.DUPLICATE_RUN, now
        ).union(
            tables.RUNS.conform(
                repair.build_registry_entries(remap_run_ids(corrected_runs), now)
            )
        )
        return [
            Append(tables.TOTALS, keyed_totals, clustered=True),
            Append(tables.DETAIL, lines),
            *build_detail_changes(
                warehouse, remap_run_ids(corrected_runs), lines, keyed_totals, registry
            ),
        ]

    def reassign_to_new_runs(table: tables.Table) -> list[Append]:
        return warehouse.revise(
            table, filter_by_runs(warehouse.read(table), old_ids), remap_run_ids
        )

    reassign_tasks = (
        partial(reassign_to_new_runs, table)
        for table in (tables.CHEQUES, tables.MOVEMENTS)
    )
    new_id_col = repair.get_replacement_run_id(new_ids).alias("new_ctrl_idx")
    repair_records = corrected_runs.select("ctrl_idx", new_id_col, "checksum")
    return [
        *chain(
            *run_concurrently(warehouse.spark, build_payroll_changes, *reassign_tasks)
        ),
        Append(tables.REPAIRS, repair_records),
    ]
