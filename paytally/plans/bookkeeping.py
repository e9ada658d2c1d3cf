"""Shared load helpers for finding pending files and runs and logging their outcomes.

Outcomes are published together with the data, so a restarted load picks up exactly the runs and
files that were not committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, nvl, substring_index

from paytally import codes, tables
from paytally.operators.paths import parse_paths
from paytally.operators.runs import collect_run_ids
from paytally.operators.sheets import Layout, filter_by_layout
from paytally.sources.inbox import Inbox, read_inbox
from paytally.sources.listing import ALL_PATHS, SearchPaths
from paytally.sources.warehouse import Append, Replace, Warehouse

# Files are selected by a sequence of paths or file names, or by a DataFrame of paths (`ruta`).
FileChoice = Sequence[str] | DataFrame | None


def read_inbox_with_warnings(
    warehouse: Warehouse,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame],
    **options,
) -> Inbox:
    """Call `read_inbox` and publish a warning for each unreadable file."""
    inbox = read_inbox(warehouse.spark, folder, file_filter, **options)
    if not inbox.unreadable.isEmpty():
        warehouse.publish(append_warnings(warehouse, inbox.unreadable))
    return inbox


def read_staged_sheets(warehouse: Warehouse, *layouts: Layout) -> DataFrame:
    """Read staged bank or cheque sheets with the given layouts, pruning all other slices."""
    slices = tables.SHEETS.slicing.needed(layout.sheet for layout in layouts)
    return filter_by_layout(warehouse.read(tables.SHEETS, slices), *layouts)


def read_staged_sheets_for_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Read the staged sheet slices that cover `runs`. The result may include unrelated rows."""
    return warehouse.read(
        tables.SHEETS, tables.SHEETS.slicing.needed(runs=collect_run_ids(runs))
    )


def read_incoming_sheets(
    warehouse: Warehouse, inbox: str | None, search_paths: SearchPaths = ALL_PATHS
) -> DataFrame:
    """Read sheets from `search_paths` in `inbox`, or from staging if no inbox is given."""
    if not inbox:
        return warehouse.read(tables.SHEETS)
    return read_inbox_with_warnings(
        warehouse, inbox, lambda listing: listing, places=search_paths
    ).sheets


def filter_files(sheets: DataFrame, files: FileChoice) -> DataFrame:
    """Return the rows of the selected files, or all rows if `files` is None."""
    if files is None:
        return sheets
    if isinstance(files, DataFrame):
        return sheets.join(files, "ruta", "left_semi")
    names = [files] if isinstance(files, str) else list(files)
    return sheets.filter(
        col("ruta").isin(names) | substring_index("ruta", "/", -1).isin(names)
    )


def get_pending_files(
    warehouse: Warehouse, sheets: DataFrame, load_type: str, files: FileChoice
) -> DataFrame:
    """Return the rows of selected files that have not been processed for this `load_type`.

    Rejected files are retried only when requested by name, and loaded files are never reloaded.
    Files that were missing or unreadable count as unprocessed.
    """
    sheets = filter_files(sheets, files)
    if not warehouse.has_table(tables.FILE_LOG):
        return sheets
    processed_files = warehouse.read(tables.FILE_LOG).filter(
        f"tipo_carga = '{load_type}' AND codigoerror NOT IN {codes.NOT_RECEIVED}"
    )
    if isinstance(files, Sequence):
        processed_files = processed_files.filter("carga_completa")
    return sheets.join(processed_files, "ruta", "left_anti")


def log_file_outcomes(
    outcomes: DataFrame,
    load_type: str,
    user: str | None,
    year: int | None = None,
    period: str | None = None,
) -> Append:
    """Build a load log append from file outcomes (`ruta`, `codigoerror`, `rows_loaded`).

    `year` and `period` default to the values parsed from each file's path.
    """
    user = user or outcomes.sparkSession.sparkContext.sparkUser()
    return append_load_log(
        parse_paths(outcomes, any_extension=True).select(
            "ruta",
            "codigoerror",
            "rows_loaded",
            lit(load_type).alias("tipo_carga"),
            nvl(lit(year), "anio").alias("anio"),
            nvl(lit(period), "quincena").alias("quincena"),
            lit(user).alias("user_carga"),
        )
    )


def append_load_log(entries: DataFrame) -> Append:
    """Build a load log append, timestamped now and flagged complete or cancelled by error code."""
    return Append(
        tables.FILE_LOG,
        entries.withColumns(
            {
                "reg_cancelado": expr("codigoerror != 0"),
                "carga_completa": expr("codigoerror = 0"),
                "fecha_carga": lit(datetime.now(UTC)),
            }
        ),
    )


def exclude_loaded_runs(warehouse: Warehouse, step: str, df: DataFrame) -> DataFrame:
    """Drop the rows of runs already accepted by `step`. Rejected runs are kept for revalidation."""
    if not warehouse.has_table(tables.RUN_LOG):
        return df
    loaded_runs = warehouse.read(tables.RUN_LOG).filter(
        (col("step") == step) & (col("codigoerror") == 0)
    )
    return df.join(loaded_runs, "ctrl_idx", "left_anti")


def log_run_outcomes(warehouse: Warehouse, outcomes: DataFrame, *steps: str) -> Replace:
    """Build an upsert of each run's `codigoerror` into the run log, keyed by step and run.

    If no `steps` are given, the `step` column of `outcomes` is used.
    """
    step_col = explode(lit(list(steps))).alias("step") if steps else "step"
    entries = outcomes.select(step_col, "ctrl_idx", "codigoerror")
    unchanged_entries = warehouse.read(tables.RUN_LOG).join(
        entries, ["step", "ctrl_idx"], "left_anti"
    )
    return Replace(tables.RUN_LOG, unchanged_entries.unionByName(entries))


def filter_accepted_runs(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows of runs whose `codigoerror` is 0."""
    return df.join(outcomes.filter("codigoerror = 0"), "ctrl_idx", "left_semi")


def append_warnings(warehouse: Warehouse, violations: DataFrame) -> Append:
    """Build an append of the violations that are not already in the warnings table."""
    if warehouse.has_table(tables.WARNINGS):
        violations = tables.WARNINGS.conform(violations).subtract(
            warehouse.read(tables.WARNINGS)
        )
    return Append(tables.WARNINGS, violations)
