"""Parallel reader for a directory tree of Excel workbooks."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from paytally.folders import Folder
from paytally.scratch import materialize
from paytally.session import pickle_module_by_value
from paytally.sources import xlsx
from paytally.sources.listing import list_files, literal_paths, file_error_column

pickle_module_by_value(xlsx)


class WorkbookScan(NamedTuple):
    rows: DataFrame
    """Sheet rows: relative path `ruta`, `hoja`, 1-based `sheet_no` and `fila`, trimmed `celdas`."""

    unreadable: DataFrame
    """`ruta` and `error` of each corrupt or non-workbook file. These are excluded from `rows`."""


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: str | int | None = None,
    skip: int = 0,
    files: DataFrame | None = None,
) -> WorkbookScan:
    """Parse the .xlsx files under `folder` on the executors and materialize their non-empty rows.

    Every file is either parsed or reported as unreadable. `files` restricts the scan to a subset
    of `list_files`. `sheet` selects one sheet by name or 1-based index, and `skip` is the number
    of leading rows to drop.

    Workbooks are zip archives and are not splittable, but sheets are streamed and hold at most
    2^20 rows, so task size does not depend on the size of the folder.
    """
    root = Folder(spark, folder)
    files = (list_files(spark, folder) if files is None else files).select(
        "ruta", file_error_column(".xlsx")
    )
    parsed_df = materialize(
        spark.read.format("binaryFile")
        .load(literal_paths(root, files.where("error IS NULL")))
        .select(root.relative_path().alias("ruta"), "content")
        .mapInArrow(
            partial(xlsx.decode, sheet=sheet), from_arrow_schema(xlsx.ROW_SCHEMA)
        )
    )
    corrupt_files_df = parsed_df.where("error IS NOT NULL").select("ruta", "error")
    rows_df = parsed_df.where(col("fila") > skip).drop("error")
    if not corrupt_files_df.isEmpty():
        rows_df = rows_df.join(corrupt_files_df, "ruta", "left_anti")
    return WorkbookScan(
        rows_df, corrupt_files_df.union(files.where("error IS NOT NULL"))
    )
