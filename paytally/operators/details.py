"""Payroll detail lines. Each has an earning side and a deduction side, and either may be empty."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from paytally import codes
from paytally.functions.aggregates import first_row, money_sum
from paytally.functions.conditions import first_error_code
from paytally.functions.text import non_blank
from paytally.operators.ordering import number_rows
from paytally.operators.runs import filter_by_runs
from paytally.operators.sheets import (
    DETAIL_LINES,
    FILE_ORDER,
    bind_by_header,
    cast_to_schema,
    filter_data_rows,
    get_sheet_headers,
)
from paytally.operators.totals import PAYEE_KEYS
from paytally.scratch import materialize
from paytally.tables import DEDUCTIONS, DETAIL, EARNINGS, LINE_DATES

EARNING, DEDUCTION = "earning", "deduction"

LINES_PER_FILE = 2_000_000
# Runs with at most this many lines are written to a single file, even if that leaves cores idle.
LINES_KEPT_TOGETHER = 100_000
# An employee's lines are contiguous, so partitioning in chunks replicates few keys across tasks.
LINES_DEALT_TOGETHER = 1_000


def parse_detail_lines(sheets: DataFrame, first_line: int) -> DataFrame:
    """Parse detail workbooks into staged lines, numbered from `first_line` in file order."""
    column_types = {
        name: dtype
        for name, dtype in DETAIL.columns.items()
        if name not in sheets.columns
    }
    headers = materialize(get_sheet_headers(sheets, DETAIL_LINES, ignore_case=True))
    rows = bind_by_header(filter_data_rows(sheets, DETAIL_LINES), headers, column_types)
    numbered = number_rows(rows, ["ctrl_idx", *FILE_ORDER], "line", first_line)
    return numbered.selectExpr("line AS fila", "ctrl_idx", *column_types)


def unpivot_line_sides(detail: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each line into one row per `side`, with concept, name, `valor` and `id_columns`."""
    return detail.selectExpr(
        *id_columns,
        f"""stack(2,
            '{EARNING}', id_concepto, nombre_concepto, valor,
            '{DEDUCTION}', id_concepto1, nombre_concepto1, valor1
        ) AS (side, id_concepto, nombre_concepto, valor)""",
    )


def attach_period_key(detail: DataFrame, totals: DataFrame) -> DataFrame:
    """Cast line dates and add the `key_quincena` from each employee's totals, if there is one.

    Lines are shuffled once for both the join and the write. They are partitioned by run, and large
    runs also by row number, to avoid skew on any employee. Keys are replicated to the partitions
    that need them. Each task holds only its keys in memory and streams its lines.
    """
    run_sizes = _count_rows_by_run(detail)
    totals = filter_by_runs(totals, list(run_sizes))
    run_sizes |= {
        run_id: num_keys
        for run_id, num_keys in _count_rows_by_run(totals).items()
        if num_keys > run_sizes[run_id]
    }
    partition_sql, num_partitions, large_run_ids = _plan_run_partitions(
        run_sizes, detail.sparkSession.sparkContext.defaultParallelism
    )
    lines = detail.withColumn(
        "task", expr(partition_sql.format(f"fila div {LINES_DEALT_TOGETHER}"))
    )
    large_run_lines = filter_by_runs(lines, large_run_ids)
    period_keys = (
        totals.join(
            large_run_lines.select(*PAYEE_KEYS, "task").distinct(), PAYEE_KEYS, "left"
        )
        .withColumn("task", expr(f"nvl(task, {partition_sql.format('id_empleado')})"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", *PAYEE_KEYS)
        .agg(expr("min(key_quincena) AS key_quincena"))
    )
    typed_lines = cast_to_schema(
        lines.repartitionById(num_partitions, "task"), LINE_DATES
    )
    joined = typed_lines.join(
        period_keys.hint("shuffle_hash"), ["task", *PAYEE_KEYS], "left"
    )
    return joined.select(*(EARNINGS.columns | DEDUCTIONS.columns))


def _count_rows_by_run(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("ctrl_idx").count().collect())


def _plan_run_partitions(
    run_sizes: Mapping[int, int], num_cores: int
) -> tuple[str, int, list[int]]:
    """Return the partition id SQL, the partition count, and the runs too large for one partition.

    The SQL is a template with a placeholder for the expression that large runs are hashed on.
    """
    rows_per_partition = min(LINES_PER_FILE, sum(run_sizes.values()) // num_cores + 1)
    rows_per_file = min(LINES_PER_FILE, max(rows_per_partition, LINES_KEPT_TOGETHER))
    map_entries = []
    assigned_rows = 0
    num_partitions = 1
    for run_id, size in sorted(run_sizes.items()):
        first_partition = assigned_rows // rows_per_partition
        num_files = math.ceil(size / rows_per_file)
        map_entries.append(f"{run_id:d}L, array({first_partition}, {num_files})")
        assigned_rows = assigned_rows + size
        num_partitions = max(num_partitions, first_partition + num_files)
    range_sql = (
        f"CAST(map({', '.join(map_entries)}) AS map<bigint, array<int>>)[ctrl_idx]"
    )
    large_run_ids = [
        run_id for run_id, size in run_sizes.items() if size > rows_per_file
    ]
    return (
        f"{range_sql}[0] + pmod(hash({{}}), {range_sql}[1])",
        num_partitions,
        large_run_ids,
    )


def union_sides(earnings: DataFrame, deductions: DataFrame) -> DataFrame:
    """Union the earnings and deductions tables, with a `side` column identifying the source."""
    deductions = deductions.withColumnsRenamed(
        {"id_concepto1": "id_concepto", "valor1": "valor"}
    )
    return deductions.selectExpr(
        "fila", f"'{DEDUCTION}' AS side", "* EXCEPT (fila)"
    ).unionByName(
        earnings.selectExpr("*", f"'{EARNING}' AS side"), allowMissingColumns=True
    )


def check_payroll_loaded(detail: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each run that has lines, with error code 707 if its totals have not been loaded."""
    loaded_runs = totals.selectExpr("ctrl_idx", "true AS has_totals").distinct()
    return (
        detail.select("ctrl_idx")
        .distinct()
        .join(loaded_runs, "ctrl_idx", "left")
        .select(
            "ctrl_idx",
            first_error_code(("has_totals IS NULL", codes.RUN_WITHOUT_TOTALS)),
        )
    )


def check_concepts(
    detail: DataFrame, totals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Strictly validate each run, returning its error code, unknown concepts and sums if valid."""
    is_earning = f"side = '{EARNING}'"
    is_deduction = f"side = '{DEDUCTION}'"
    unknown_concepts_sql = (
        "sort_array(collect_list(id_concepto) FILTER (WHERE listed IS NULL AND {}))"
    )
    run_summaries = (
        unpivot_line_sides(detail, "ctrl_idx")
        .groupBy("ctrl_idx", "side", "id_concepto")
        .agg(expr("count(*) AS lines"), expr("sum(valor) AS valor"))
        .join(
            catalog.selectExpr("id_concepto", "true AS listed"), "id_concepto", "left"
        )
        .groupBy("ctrl_idx")
        .agg(
            expr(unknown_concepts_sql.format(is_earning)).alias("unknown_earnings"),
            expr(unknown_concepts_sql.format(is_deduction)).alias("unknown_deductions"),
            expr(f"sum(lines) FILTER (WHERE {is_earning}) AS lines_loaded"),
            money_sum("valor", where=is_earning).alias("earnings"),
            money_sum("valor", where=is_deduction).alias("deductions"),
        )
    )
    error_code = first_error_code(
        ("has_totals IS NULL", codes.RUN_WITHOUT_TOTALS),
        ("size(unknown_earnings) > 0", codes.UNKNOWN_EARNING),
        ("size(unknown_deductions) > 0", codes.UNKNOWN_DEDUCTION),
    )
    loaded_runs = totals.selectExpr("ctrl_idx", "true AS has_totals").distinct()
    metrics = ("lines_loaded", "earnings", "deductions")
    return (
        run_summaries.join(loaded_runs, "ctrl_idx", "left")
        .select(
            "ctrl_idx", error_code, "unknown_earnings", "unknown_deductions", *metrics
        )
        .withColumns(
            {name: expr(f"IF(codigoerror = 0, {name}, 0)") for name in metrics}
        )
    )


def find_concept_errors(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find runs using concepts missing from the catalog, with the error code as `concept_fault`."""
    error_code_sql = (
        f"IF(side = '{EARNING}', {codes.UNKNOWN_EARNING}, {codes.UNKNOWN_DEDUCTION})"
    )
    return (
        unpivot_line_sides(detail, "ctrl_idx")
        .select("ctrl_idx", "side", "id_concepto")
        .dropna()
        .distinct()
        .join(catalog, "id_concepto", "left_anti")
        .groupBy("ctrl_idx")
        .agg(expr(f"min({error_code_sql}) AS concept_fault"))
    )


def find_new_concepts(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find named concepts missing from the catalog, with their source run as `added_by`.

    Keeps the first name for each concept, ordered by run, then earnings before deductions, then
    file order.
    """
    first_occurrence = first_row(
        ["nombre_concepto", "ctrl_idx AS added_by"],
        ["ctrl_idx", f"side = '{DEDUCTION}'", "fila"],
    )
    return (
        unpivot_line_sides(detail, "ctrl_idx", "fila")
        .join(catalog, "id_concepto", "left_anti")
        .withColumn("nombre_concepto", non_blank("nombre_concepto"))
        .dropna(subset=["id_concepto", "nombre_concepto"])
        .groupBy("id_concepto")
        .agg(first_occurrence.alias("first"))
        .select("id_concepto", "first.*")
    )


def upsert_concepts(catalog: DataFrame, detail: DataFrame) -> DataFrame:
    """Append the new concepts in `detail` to the catalog. Existing entries are never updated."""
    return catalog.unionByName(find_new_concepts(detail, catalog))


def describe_off_cycle_runs(
    runs: DataFrame, detail: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each off-cycle run with the id and name of the earning concept on its first line."""
    off_cycle_runs = runs.filter(col("run_type") == codes.OFF_CYCLE)
    first_concepts = (
        detail.join(off_cycle_runs, "ctrl_idx", "left_semi")
        .groupBy("ctrl_idx")
        .agg(expr("min_by(id_concepto, fila) AS id_concepto"))
    )
    return (
        off_cycle_runs.join(first_concepts, "ctrl_idx", "left")
        .join(catalog, "id_concepto", "left")
        .selectExpr("ctrl_idx", "id_concepto", "nombre_concepto AS desc_extraor")
    )


def with_descriptions(registry: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Update `desc_extraor` in the registry for the runs that have a description."""
    updates = descriptions.selectExpr("ctrl_idx", "desc_extraor AS description")
    return (
        registry.join(updates, "ctrl_idx", "left")
        .withColumn("desc_extraor", coalesce("description", "desc_extraor"))
        .drop("description")
    )
