"""Stage incoming files and validate them before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paytally import tables
from paytally.operators import paths, rosters, sheet_checks
from paytally.operators.details import parse_detail_lines
from paytally.operators.runs import PENDING, find_runs
from paytally.plans.bookkeeping import (
    read_incoming_sheets,
    read_inbox_with_warnings,
    read_staged_sheets_for_runs,
)
from paytally.plans.summaries import get_next_sequence_value
from paytally.scratch import materialize, write_and_read
from paytally.session import run_concurrently
from paytally.sources.listing import list_files
from paytally.sources.warehouse import Append, Replace, Warehouse

COMPACT_SHEETS = tables.Table("compact_sheets", tables.SHEETS.columns)


def stage_inbox(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, inbox: str
) -> DataFrame:
    """Parse inbox files once into the shared staging tables and return row counts per sheet.

    Already staged paths are skipped, so a corrected file needs a new name. A payroll file is
    assigned to the first pending run matching its path, and stays in the inbox until one exists.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    staged_paths = warehouse.read(tables.SHEETS).select("ruta").distinct()
    new_sheets = read_inbox_with_warnings(
        warehouse,
        inbox,
        lambda listing: listing.join(staged_paths, "ruta", "left_anti"),
    ).sheets
    pending_runs = find_runs(warehouse.read(tables.RUNS), PENDING)
    payroll_sheets = paths.assign_runs(new_sheets, pending_runs)
    other_sheets = new_sheets.filter(f"NOT {paths.IS_PAYROLL}")
    sheets = warehouse.write(
        Append(tables.SHEETS, payroll_sheets.unionByName(other_sheets))
    )
    detail_lines = parse_detail_lines(
        sheets.rows, get_next_sequence_value(warehouse, tables.DETAIL, "fila")
    )
    warehouse.publish(sheets, Append(tables.DETAIL, detail_lines, clustered=True))
    return sheets.rows.groupBy("ruta", "hoja", "ctrl_idx").agg(
        expr("count(*) AS rows_staged")
    )


def find_period_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Match files to pending runs by path, reporting code 701 for runs with no files."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    pending_runs = find_runs(warehouse.read(tables.RUNS), PENDING)
    if not inbox:
        return paths.find_period_files(pending_runs, warehouse.read(tables.SHEETS))
    return paths.find_period_files(
        pending_runs, list_files(spark, inbox, paths.list_run_folders(pending_runs))
    )


def check_sheet_layouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """List all missing headers and column or row count mismatches in the incoming sheets."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return sheet_checks.check_sheet_layouts(read_incoming_sheets(warehouse, inbox))


def check_roster_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every employee id that would get a pending run rejected, so all can be fixed at once."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    pending_runs = find_runs(warehouse.read(tables.RUNS), PENDING)
    roster = rosters.Rosters(
        read_staged_sheets_for_runs(warehouse, pending_runs), pending_runs
    ).rows()
    return rosters.check_roster_ids(roster, warehouse.read(tables.EMPLOYEES))


def drop_empty_columns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Publish each sheet's data rows without empty columns, and return the dropped positions."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    sheets = read_incoming_sheets(warehouse, inbox)
    empty_columns = materialize(sheet_checks.find_empty_columns(sheets))
    warehouse.publish(
        Replace(COMPACT_SHEETS, sheet_checks.drop_empty_columns(sheets, empty_columns))
    )
    return empty_columns


def quarantine_unreadable_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse all rosters and detail lines into typed columns, and quarantine unparseable values.

    The typed rows, with nulls for those values, are published as the outputs `typed_rosters` and
    `typed_detail`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    output_dirs = {
        name: warehouse.new_output(name) for name in ("typed_rosters", "typed_detail")
    }

    def write_typed_rosters() -> DataFrame:
        raw_rows = rosters.read_rosters_as_text(warehouse.read(tables.SHEETS))
        typed_rows = sheet_checks.parse_with_rejects(
            raw_rows, sheet_checks.ROSTER_READERS
        )
        return write_and_read(typed_rows, output_dirs["typed_rosters"])

    def write_typed_detail() -> DataFrame:
        raw_rows = warehouse.read(tables.DETAIL)
        typed_rows = sheet_checks.parse_with_rejects(
            raw_rows, sheet_checks.DETAIL_READERS
        )
        return write_and_read(typed_rows, output_dirs["typed_detail"])

    rejects = sheet_checks.build_quarantine_rows(
        *run_concurrently(spark, write_typed_rosters, write_typed_detail)
    )
    return warehouse.publish(Replace(tables.QUARANTINE, rejects), outputs=output_dirs)[
        tables.QUARANTINE
    ]
