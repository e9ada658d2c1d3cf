"""Discover the bank and cheque files to load, and report missing or unreadable ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from paytally import codes, tables
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.paths import parse_paths
from paytally.operators.sheets import filter_by_layout
from paytally.plans.bookkeeping import (
    FileChoice,
    log_file_outcomes,
    read_inbox_with_warnings,
    read_staged_sheets,
    get_pending_files,
)
from paytally.plans.file_loads import FileLoad
from paytally.scratch import materialize
from paytally.sources.inbox import FILE_KINDS
from paytally.sources.listing import ALL_PATHS, SearchPaths
from paytally.sources.warehouse import Change, Warehouse


class Delivery(NamedTuple):
    kind: str

    sheets: DataFrame
    """Rows from the pending files that were read successfully."""

    failures: list[DataFrame]
    """Outcomes of the missing or unreadable files."""

    by_name: bool
    from_inbox: bool

    def changes(
        self,
        load: FileLoad,
        user: str | None,
        year: int | None = None,
        period: str | None = None,
    ) -> list[Change]:
        """Return the load's table changes plus a log entry for every file."""
        if self.kind == codes.TRANSFER_FILE and not self.by_name:
            year = period = None
        outcomes = union_failures(load.outcomes, self.failures)
        return [
            *load.changes,
            log_file_outcomes(outcomes, self.kind, user, year, period),
        ]

    def periods(self, year: int | None, period: str | None) -> DataFrame:
        """Return the files that are ready to load, each with its period.

        For files selected by name, `year` and `period` override the values parsed from the path;
        otherwise they act as filters. A period is loaded only once, so all of its files are
        deferred if any of them is missing or unreadable.
        """

        def resolve_periods(files: DataFrame) -> DataFrame:
            files = parse_paths(
                files.select("ruta").distinct(), any_extension=self.from_inbox
            )
            for column, value in zip(PERIOD_KEYS, (year, period)):
                if value is not None and self.by_name:
                    files = files.withColumn(column, lit(value))
                elif value is not None:
                    files = files.filter(col(column) == value)
            return files.select("ruta", *PERIOD_KEYS)

        ready_files = resolve_periods(self.sheets)
        for outcomes in self.failures:
            ready_files = ready_files.join(
                materialize(resolve_periods(outcomes)), PERIOD_KEYS, "left_anti"
            )
        return ready_files


def read_delivery(
    warehouse: Warehouse, kind: str, files: FileChoice, inbox: str | None
) -> Delivery:
    """Read pending files of one kind from staging or `inbox`, without opening other inbox files.

    Only the folder for that kind is listed. Files selected by name may be in any folder, and
    fail with code 701 if they are not found.
    """
    layout = FILE_KINDS[kind].layout
    path_filter = FILE_KINDS[kind].place
    by_name = isinstance(files, Sequence)

    def select_pending_files(listing: DataFrame) -> DataFrame:
        return get_pending_files(
            warehouse, listing if by_name else listing.filter(path_filter), kind, files
        )

    if inbox:
        search_paths = (
            _resolve_search_paths(warehouse, files)
            if by_name
            else [FILE_KINDS[kind].folder]
        )
        inbox_contents = read_inbox_with_warnings(
            warehouse,
            inbox,
            select_pending_files,
            layout=layout if by_name else None,
            places=search_paths,
        )
        sheets = filter_by_layout(inbox_contents.sheets, layout)
        found_files = inbox_contents.files
        unreadable_files = found_files.join(
            inbox_contents.unreadable, "ruta", "left_semi"
        )
        failures = [build_failed_outcomes(unreadable_files, codes.UNREADABLE_FILE)]
    else:
        sheets = get_pending_files(
            warehouse, read_staged_sheets(warehouse, layout), kind, files
        )
        found_files, failures = sheets.select("ruta"), []
    if by_name:
        loaded_files = warehouse.read(tables.FILE_LOG).filter(
            f"carga_completa AND tipo_carga = '{kind}'"
        )
        missing_files = _find_missing_files(
            files, found_files.union(loaded_files.select("ruta"))
        )
        failures.append(build_failed_outcomes(missing_files, codes.MISSING_FILE))
    return Delivery(kind, sheets, failures, by_name, from_inbox=bool(inbox))


def build_failed_outcomes(files: DataFrame, error_code: int) -> DataFrame:
    return files.selectExpr("ruta", f"{error_code} AS codigoerror", "0L AS rows_loaded")


def union_failures(outcomes: DataFrame, failures: Sequence[DataFrame]) -> DataFrame:
    """Union a load's `outcomes` with those of the files that could not be read."""
    outcomes = outcomes.select("ruta", "codigoerror", "rows_loaded")
    return reduce(DataFrame.unionByName, failures, outcomes)


def _resolve_search_paths(warehouse: Warehouse, names: Sequence[str]) -> SearchPaths:
    """Return the given paths for direct lookup, or `ALL_PATHS` if any is a bare file name."""
    are_paths = all("/" in name for name in _listed(names))
    return _paths_to_df(warehouse.spark, names) if are_paths else ALL_PATHS


def _find_missing_files(names: Sequence[str], known_files: DataFrame) -> DataFrame:
    path_and_basename_expr = (
        "explode(array(ruta, substring_index(ruta, '/', -1))) AS ruta"
    )
    return _paths_to_df(known_files.sparkSession, names).subtract(
        known_files.distinct().selectExpr(path_and_basename_expr)
    )


def _paths_to_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    path_array = lit(_listed(names)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(path_array).alias("ruta"))


def _listed(names: Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
