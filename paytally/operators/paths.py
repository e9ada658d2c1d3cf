"""Extract run and period metadata from input file paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
)

from paytally import codes
from paytally.functions.conditions import first_error_code
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.joins import lookup

IS_PAYROLL = "ruta LIKE 'nomina %'"

# `nomina {type}/Respaldos/{year}/{period}_{name}.xlsx` or `Dispersion/{year}/{period}_{name}.xlsx`
_PERIOD_PATH_PATTERN = r"^(?:nomina (.*)/Respaldos|Dispersion)/(\d{4})/(\d\d)_([^/]+)\."


def parse_paths(files: DataFrame, any_extension: bool = False) -> DataFrame:
    """Add the `run_type`, period and `file_name` parsed from `ruta`, or null where absent.

    With `any_extension`, paths with other extensions, such as .XLSX or .xls, are also parsed.
    """
    pattern = _PERIOD_PATH_PATTERN + (r"[^./]+\z" if any_extension else r"xlsx\z")

    def extract_group(index: int) -> Column:
        return nullif(regexp_extract("ruta", pattern, index), lit(""))

    path_fields = struct(
        extract_group(1).alias("run_type"),
        extract_group(2).cast("int").alias("anio"),
        extract_group(3).alias("quincena"),
        extract_group(4).alias("file_name"),
    )
    # The generator blocks predicate pushdown, which would parse the path on every row of every file.
    return files.select("*", inline(array(path_fields)))


def list_run_folders(runs: DataFrame) -> list[str]:
    """List the inbox folders that contain the files of the given registered runs."""
    run_rows = runs.select("run_type", "anio").collect()
    return [f"nomina {run_type}/Respaldos/{year:04}" for run_type, year in run_rows]


def find_period_files(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Join runs to their files (`ruta`) by type and period. Runs without a file get code 701."""
    files = parse_paths(listing.select("ruta").distinct())
    return runs.join(files, ["run_type", *PERIOD_KEYS], "left").select(
        "ctrl_idx",
        "ruta",
        "file_name",
        first_error_code(("ruta IS NULL", codes.MISSING_FILE)),
    )


def assign_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return payroll file rows with the lowest `ctrl_idx` among the `runs` matching their path."""
    first_runs = runs.groupBy("run_type", *PERIOD_KEYS).agg(
        expr("min(ctrl_idx) AS ctrl_idx")
    )
    files = parse_paths(df.select("ruta").distinct(), any_extension=True)
    runs_by_path = files.join(first_runs, ["run_type", *PERIOD_KEYS]).select(
        "ruta", "ctrl_idx"
    )
    return lookup(df.drop("ctrl_idx"), runs_by_path, ["ruta"], "inner")
