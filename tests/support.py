"""Test data builders and assertion helpers. All names and figures are synthetic."""

from __future__ import annotations

import calendar
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paytally import codes, tables
from paytally.operators.rosters import ROSTER_COLUMNS
from paytally.operators.statements import DAILY_HEADERS, MONTHLY_FIELD_WIDTHS
from paytally.sources.warehouse import Warehouse

OPENING_TABLES = (
    tables.CALENDAR,
    tables.CLASSES,
    tables.CONCEPTS,
    tables.RUNS,
    tables.EMPLOYEES,
    tables.TOTALS,
    tables.FEES,
    tables.TRANSFERS,
    tables.CHEQUES,
    tables.MOVEMENTS,
    tables.MANUAL_MOVEMENTS,
    tables.DETAIL,
    tables.SHEETS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    tables.MONEY: pa.decimal128(18, 2),
}


class Stopped(Exception):
    """Raised to simulate a job failure."""


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def write_parquet(path: Path, table: tables.Table, rows: Iterable[Mapping]) -> None:
    """Write dict rows to Parquet, casting money values to decimals and ISO strings to dates."""

    def convert(value, dtype: str):
        if value is None or dtype not in (tables.MONEY, "date"):
            return value
        return parse_date(str(value)) if dtype == "date" else Decimal(str(value))

    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    typed_rows = [
        {name: convert(row[name], table.columns[name]) for name in row} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


class JobHarness:
    """Test harness for running jobs against seed tables and a warehouse store."""

    def __init__(self, spark: SparkSession, data_dir: str | Path, base_dir: Path):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.store_dir = str(base_dir / "store")
        self.inbox = base_dir / "inbox"

    @classmethod
    def empty(cls, spark: SparkSession, base_dir: Path) -> JobHarness:
        harness = cls(spark, base_dir / "data", base_dir)
        harness.put(tables.CALENDAR, *make_semimonthly_calendar(2024))
        return harness

    def put(self, table: tables.Table, *rows: Mapping) -> None:
        write_parquet(Path(self.data_dir, f"{table.name}.parquet"), table, rows)

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        return job(self.spark, self.data_dir, self.store_dir, **options)

    @property
    def books(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir, self.store_dir)

    def rows(self, table: tables.Table, *columns: str) -> list:
        return values(self.books.read_as_stored(table), *columns)

    def files(self, dir_pattern: str = "**") -> set[Path]:
        """Return all Parquet files ever written to store directories matching `dir_pattern`."""
        return set(Path(self.store_dir).glob(f"{dir_pattern}/*.parquet"))

    def spoil(self, *dir_patterns: str) -> None:
        """Corrupt the matching data files so that any job that reads them fails."""
        for files in map(self.files, dir_patterns):
            assert files
            for file in files:
                file.write_bytes(b"spoilt for the test")


def count_files_read(df: DataFrame, directory: str) -> int:
    """Execute a shuffle-free query and count the files it scanned under `directory`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    num_files = 0
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "FileSourceScanExec":
            if (
                f"/{directory}/"
                in node.relation().location().rootPaths().head().toString()
            ):
                num_files += node.metrics().apply("numFiles").value()
    return num_files


def get_broadcast_plans(*dfs: DataFrame) -> list[str]:
    """Return the broadcast exchange subplans in each DataFrame's initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan() for df in dfs]
    broadcast_plans = []
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.initialPlan())
        elif node_type == "BroadcastExchangeExec":
            broadcast_plans.append(node.toString())
    return broadcast_plans


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples (nulls first), or as scalars if only one is given."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ("*",))).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_rows(result: DataFrame, *expected: str) -> None:
    """Assert that `result` has exactly the expected rows, ignoring order.

    Each expected row is a string of space-separated values, with "-" for null.
    """

    def format_value(value) -> str:
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return "-" if value is None else str(value).strip()

    assert sorted(
        " ".join(map(format_value, row)) for row in result.collect()
    ) == sorted(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `result` has the same columns and rows as DuckDB returns for `sql`."""
    expected = query_duckdb(sql, data_dir)
    assert result.columns == expected.columns
    expected_rows = _to_multiset(expected.fetchall())
    actual_rows = _to_multiset(result.toArrow().to_pylist())
    assert (
        list(expected_rows - actual_rows)[:3],
        list(actual_rows - expected_rows)[:3],
    ) == ([], [])


def query_duckdb(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def _to_multiset(rows: Iterable) -> Counter:
    def to_hashable(value):
        if isinstance(value, dict):
            value = list(value.values())
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))


def make_semimonthly_calendar(year: int) -> list[dict]:
    return [
        {
            "anio": year,
            "quincena": f"{2 * month - 1 + half:02}",
            "mes": f"{month:02}",
            "fecha_ini": date(year, month, first),
            "fecha_fin": date(year, month, last),
        }
        for month in range(1, 13)
        for half, (first, last) in enumerate(
            [(1, 15), (16, calendar.monthrange(year, month)[1])]
        )
    ]


def make_pending_run(
    ctrl_idx: int, period: str = "01", run_type: str = codes.REGULAR
) -> dict:
    return {
        "ctrl_idx": ctrl_idx,
        "anio": 2024,
        "quincena": period,
        "nombre_nomina": run_type,
        "reg_cancelado": False,
        "carga_completa": False,
    }


def live(
    ctrl_idx: int, period: str = "01", run_type: str = codes.REGULAR, paid=None
) -> dict:
    return make_pending_run(ctrl_idx, period, run_type) | {
        "carga_completa": True,
        "fec_pago": paid,
    }


def employee(number: int, **fields) -> dict:
    return {"id_empleado": number, "activo": True, "id_universo": "A"} | fields


def total(run: int, number: int, net, paid="2024-01-15") -> dict:
    key = {"key_quincena": run * 1000 + number, "ctrl_idx": run, "id_empleado": number}
    return key | {"liquido": net, "fec_pago": paid}


def make_fee(run: int, identifier, net, paid="2024-01-15", programme="P") -> dict:
    key = {"ctrl_idx": run, "identificador": str(identifier), "subprograma": programme}
    return key | {"liquido": net, "fecha_pago": paid}


def detail(*lines: tuple[int, int | None, Mapping]) -> list[dict]:
    """Build payroll detail rows from (run, employee_id, fields) tuples, numbered in file order."""
    return [
        {"fila": number, "ctrl_idx": run, "id_empleado": employee_id, **fields}
        for number, (run, employee_id, fields) in enumerate(lines, start=1)
    ]


def make_transfer(
    number: int, payee: int | None, amount, period: str = "01", **fields
) -> dict:
    batch = {"ctrl_id": 1, "anio": 2024, "quincena": period, "nota_desc": "PAY"}
    return (
        batch
        | {
            "id": number,
            "id_empleado": payee,
            "num_cuenta": "01",
            "monto": amount,
        }
        | fields
    )


def cheque(number: int | None, **fields) -> dict:
    return {
        "num_cheque": number,
        "id_empleado": 0,
        "num_poliza": 0,
        "estado": "creado",
    } | fields


def make_movement(number: int | None, value_date, **fields) -> dict:
    dates = {"fecha_op": value_date or "2024-01-01", "fecha_val": value_date}
    blanks = dict.fromkeys(("codigo", "cuenta_pago", "nombre_benef"), "")
    zeros = dict.fromkeys(("cargo", "abono", "cheque", "ctrl_idx"), 0)
    return {"movto": number} | dates | blanks | zeros | fields


def sheet(
    path: str, name: str, rows: Iterable[Sequence], run: int | None = None
) -> list[dict]:
    """Build staging rows for one worksheet, numbered from 1."""
    return [
        {
            "ruta": path,
            "hoja": name,
            "fila": number,
            "ctrl_idx": run,
            "celdas": _stringify_cells(cells),
        }
        for number, cells in enumerate(rows, start=1)
    ]


def make_roster_cells(*employees: int | Mapping) -> list[list]:
    """Build roster rows with a full header from employee IDs or dicts of field values."""
    fields = [
        emp if isinstance(emp, Mapping) else {"id_empleado": emp} for emp in employees
    ]
    return [
        [name.upper() for name in ROSTER_COLUMNS],
        *([*map(f.get, ROSTER_COLUMNS)] for f in fields),
    ]


def make_contractor_cells(*ids, paid="12/01/2024") -> dict[str, list[list]]:
    """Build both sheets of a contractor workbook, with a fee of 100 and net pay of 90 per ID."""
    banner = [["BANNER"]] * 10
    fees = [
        ["U", "P", id_, "N", "JOB", 1, paid, 1, "FEE", 100, 2, "TAX", 10] for id_ in ids
    ]
    totals = [[None, None, id_, *[None] * 6, 100, 10, 90] for id_ in ids]
    return {"POSTNOMINA": banner + fees, "ANEXO I": banner + totals}


def make_daily_statement_cells(*movements: tuple) -> list[list]:
    """Build daily bank statement rows from (number, day, description, signed amount) tuples."""
    rows = (
        ["01", day, day, text, amount, 0, number]
        for number, day, text, amount in movements
    )
    return [list(DAILY_HEADERS), *rows]


def make_statement_line(**fields) -> str:
    return "".join(
        str(fields.get(name, "")).ljust(n) for name, n in MONTHLY_FIELD_WIDTHS.items()
    )


def write_workbook(
    path: Path, sheets: Mapping[str, Iterable[Sequence] | str], **parts: str
) -> None:
    """Write a minimal .xlsx file. Each sheet is given as rows of text cells or as raw row XML."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="s{n}" Target="s{n}.xml"/>' for n in range(len(sheets))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {rels_ns}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for number, rows in enumerate(sheets.values()):
            xml = rows if isinstance(rows, str) else "".join(map(_build_row_xml, rows))
            archive.writestr(
                f"xl/s{number}.xml",
                f"<worksheet {main_ns}><sheetData>{xml}</sheetData></worksheet>",
            )
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}.xml", f"<part {main_ns}>{xml}</part>")


def _build_row_xml(cells: Sequence) -> str:
    texts = (escape(cell or "") for cell in _stringify_cells(cells))
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in texts)
        + "</row>"
    )


def _stringify_cells(cells: Sequence) -> list[str | None]:
    return [None if cell is None else str(cell) for cell in cells]
