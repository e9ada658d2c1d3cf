"""Generate copies of the sample tables with synthetic data corruption for testing."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from paytally import tables
from tests.support import OPENING_TABLES

# Primary key columns and other non-nullable columns, by table.
_KEY_COLUMNS = {
    tables.CALENDAR: {"anio", "quincena"},
    tables.CLASSES: {"id_universo"},
    tables.CONCEPTS: {"id_concepto"},
    tables.RUNS: {"ctrl_idx"},
    tables.EMPLOYEES: {"id_empleado"},
    tables.TOTALS: {"key_quincena"},
    tables.TRANSFERS: {"id"},
    tables.DETAIL: {"fila"},
    tables.SHEETS: {"ruta", "hoja", "fila"},
}
_NON_NULL_COLUMNS = {
    tables.CALENDAR: {"mes", "fecha_ini", "fecha_fin"},
    tables.RUNS: {
        "anio",
        "quincena",
        "nombre_nomina",
        "carga_completa",
        "reg_cancelado",
    },
    tables.EMPLOYEES: {"activo"},
    tables.TOTALS: {"ctrl_idx", "id_empleado"},
    tables.FEES: {"ctrl_idx", "identificador"},
    tables.TRANSFERS: {
        "anio",
        "quincena",
        "ctrl_id",
        "monto",
        "nota_desc",
        "num_cuenta",
    },
    tables.CHEQUES: {"id_empleado", "num_poliza"},
    tables.MOVEMENTS: {"abono", "cargo", "codigo", "ctrl_idx", "fecha_op"}
    | {"cuenta_pago", "nombre_benef"},
    tables.DETAIL: {"ctrl_idx"},
    tables.SHEETS: {"celdas"},
}
_EDGE_CASE_CELLS = (
    *(
        None,
        "",
        " \t",
        "0",
        "-3.995",
        "+7",
        "1e3",
        ".5",
        "1,200.00",
        "9" * 20,
        "N/A",
        "REF:12.9",
    ),
    *("31/02/2024", "1-2-2024 8:00", "1/2-2024", "2024-9-3", "2024-13-01", "05/06/24"),
)
_MAX_AMOUNT = Decimal("9" * 16 + ".99")
_CORRUPTION_RATE = 0.03


def corrupt_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Write a randomly corrupted copy of the tables in `source_dir` to `target_dir`.

    Injects nulls, values from other rows, padding and edge-case cells, and drops and duplicates
    rows.
    """
    rng = Random(seed)
    for table in OPENING_TABLES:
        arrow_table = pq.read_table(source_dir / f"{table.name}.parquet")
        rows = arrow_table.to_pylist()
        corrupted_rows = [
            {
                column: _corrupt_value(rng, table, column, value, rows)
                for column, value in row.items()
            }
            for row in rows
            if rng.random() > _CORRUPTION_RATE
        ]
        if table not in _KEY_COLUMNS:
            corrupted_rows += rng.sample(corrupted_rows, len(corrupted_rows) // 10)
        rng.shuffle(corrupted_rows)
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows, arrow_table.schema),
            target_dir / f"{table.name}.parquet",
        )


def _corrupt_value(
    rng: Random, table: tables.Table, column: str, value, rows: list[dict]
):
    def should_corrupt() -> bool:
        return rng.random() < _CORRUPTION_RATE

    if column == "celdas":
        cells = [
            rng.choice(_EDGE_CASE_CELLS) if rng.random() < 0.004 else cell
            for cell in value
        ]
        return [f"{cell}\t" if cell and should_corrupt() else cell for cell in cells]
    if column in tables.PADDED_KEYS and value and should_corrupt():
        return f"\t{value} \r\n"
    if column in _KEY_COLUMNS.get(table, ()):
        return value
    if should_corrupt():
        return rng.choice(rows)[column]
    if (
        should_corrupt()
        and column not in _NON_NULL_COLUMNS.get(table, ())
        and table is not tables.SHEETS
    ):
        return None
    if should_corrupt() and isinstance(value, Decimal):
        return rng.choice([-value, value * 0, value + Decimal("0.01"), _MAX_AMOUNT])
    if should_corrupt() and table.columns[column] == "date" and value:
        return value + timedelta(days=rng.randint(-20, 20))
    return value
