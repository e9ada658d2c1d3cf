"""Load explicitly requested files, regardless of their name or location in the inbox."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from paytally import codes, tables
from paytally.operators.calendar import PERIOD_KEYS
from paytally.plans import file_loads
from paytally.plans.bookkeeping import append_load_log, read_inbox_with_warnings
from paytally.plans.deliveries import build_failed_outcomes, union_failures
from paytally.scratch import materialize
from paytally.sources.inbox import FILE_KINDS
from paytally.sources.warehouse import Warehouse, trim_keys

_FILE = ["ruta", "tipo_carga"]


class _LoadSpec(NamedTuple):
    prepare: Callable[[Warehouse, DataFrame], file_loads.FileLoad]

    if_empty: int
    """Outcome code for an empty workbook."""

    if_repeated: int
    """Outcome code for a file that was already loaded and has not changed."""


# Covers every file kind except transfers, whose own validation rejects duplicate loads.
_LOAD_SPECS = {
    codes.CHEQUE_REGISTER: _LoadSpec(
        file_loads.cheque_registers, codes.ACCEPTED, codes.ACCEPTED
    ),
    codes.CHEQUE_LISTING: _LoadSpec(
        file_loads.cheque_listings, codes.ACCEPTED, codes.ACCEPTED
    ),
    codes.DAILY_STATEMENT: _LoadSpec(
        file_loads.daily_statements, codes.BAD_STATEMENT_WIDTH, codes.NO_NEW_RECORDS
    ),
    codes.MONTHLY_STATEMENT: _LoadSpec(
        file_loads.monthly_statements, codes.NO_NEW_RECORDS, codes.NO_NEW_RECORDS
    ),
}


def load_requested_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    inbox: str,
    requests: DataFrame | str,
) -> DataFrame:
    """Process load requests, log every attempt, and return the new log entries.

    `requests` holds `tables.LOAD_REQUESTS` rows, as a DataFrame or a Parquet path. Each row gives a
    user, a file kind, a path under `inbox`, a period and optionally the period that the transfers
    paid for. The first sheet of each workbook is read, regardless of its name.

    Missing files get code 701 and unreadable files 700. Any failed request can be retried, and is
    not rejected because of transfers loaded for its period since its first attempt. Requesting an
    already loaded file counts as a new first attempt and loads no duplicates. Requests for the same
    file are deduplicated, keeping the earliest period. Each file kind is published separately,
    together with its log entries.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    requests = spark.read.parquet(requests) if isinstance(requests, str) else requests
    file_log = warehouse.read(tables.FILE_LOG)
    pending_requests = materialize(
        trim_keys(tables.LOAD_REQUESTS.conform(requests), tables.LOAD_REQUESTS)
        .groupBy(*_FILE)
        .agg(F.min(struct(*PERIOD_KEYS, "real_quincena", "user_carga")).alias("first"))
        .select(*_FILE, "first.*")
    )
    requested_kinds = {
        kind for (kind,) in pending_requests.select("tipo_carga").distinct().collect()
    }
    if unknown_kinds := requested_kinds - set(FILE_KINDS):
        raise ValueError(
            f"tipo_carga must be one of {', '.join(FILE_KINDS)}, not {unknown_kinds}"
        )
    log_entries = [
        _load_kind(
            warehouse, inbox, kind, pending_requests.filter(col("tipo_carga") == kind)
        )
        for kind in FILE_KINDS
        if kind in requested_kinds
    ]
    return reduce(DataFrame.unionByName, log_entries, file_log.limit(0))


def _load_kind(
    warehouse: Warehouse, inbox: str, kind: str, requests: DataFrame
) -> DataFrame:
    inbox_data = read_inbox_with_warnings(
        warehouse,
        inbox,
        lambda df: df,
        layout=FILE_KINDS[kind].layout,
        ignore_names=True,
        places=requests,
    )
    failures = [
        build_failed_outcomes(
            requests.join(inbox_data.files, "ruta", "left_anti"), codes.MISSING_FILE
        ),
        build_failed_outcomes(inbox_data.unreadable, codes.UNREADABLE_FILE),
    ]
    if kind == codes.TRANSFER_FILE:
        readable = requests.join(inbox_data.files, "ruta").join(
            inbox_data.unreadable, "ruta", "left_anti"
        )
        load = file_loads.prepare_transfer_load(
            warehouse, inbox_data.sheets, _flag_stragglers(warehouse, readable)
        )
        empty_code = codes.BAD_TRANSFER_WIDTH
    else:
        prepare, empty_code, duplicate_code = _LOAD_SPECS[kind]
        checksum = expr("bit_xor(xxhash64(fila, celdas)) AS checksum")
        checksums = materialize(inbox_data.sheets.groupBy("ruta").agg(checksum))
        already_loaded = _find_already_loaded_files(warehouse, kind, checksums)
        failures.append(build_failed_outcomes(already_loaded, duplicate_code))
        requests = requests.join(checksums, "ruta", "left")
        load = prepare(
            warehouse, inbox_data.sheets.join(already_loaded, "ruta", "left_anti")
        )
    outcomes = union_failures(load.outcomes, failures)
    log_entries = requests.join(outcomes, "ruta", "left").fillna(
        {"codigoerror": empty_code, "rows_loaded": 0}
    )
    return warehouse.publish(*load.changes, append_load_log(log_entries))[
        tables.FILE_LOG
    ]


def _find_already_loaded_files(
    warehouse: Warehouse, kind: str, checksums: DataFrame
) -> DataFrame:
    """Return files already loaded with the same checksum, or by a job that records no checksum."""
    completed_loads = _read_file_log(warehouse, kind).filter("carga_completa")
    previous_checksums = completed_loads.selectExpr("ruta AS loaded", "checksum AS was")
    return checksums.join(
        previous_checksums, expr("ruta = loaded AND nvl(was = checksum, true)"), "semi"
    )


def _flag_stragglers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add `is_straggler`, marking files first attempted by their period's first transfer load.

    Only attempts after the file's last successful load are considered.
    """
    file_log = _read_file_log(warehouse, codes.TRANSFER_FILE)
    first_loads = (
        file_log.filter("rows_loaded > 0")
        .groupBy(*PERIOD_KEYS)
        .agg(expr("min(fecha_carga) AS first_load"))
    )
    latest_loads = (
        file_log.filter("carga_completa")
        .groupBy("ruta")
        .agg(expr("max(fecha_carga) AS loaded"))
    )
    first_attempts = (
        file_log.join(latest_loads, "ruta", "left")
        .filter("loaded IS NULL OR fecha_carga > loaded")
        .groupBy("ruta")
        .agg(expr("min(fecha_carga) AS first_attempt"))
    )
    return (
        requests.join(first_attempts, "ruta", "left")
        .join(first_loads, PERIOD_KEYS, "left")
        .selectExpr(*requests.columns, "first_attempt <= first_load AS is_straggler")
    )


def _read_file_log(warehouse: Warehouse, kind: str) -> DataFrame:
    return warehouse.read(tables.FILE_LOG).filter(col("tipo_carga") == kind)
