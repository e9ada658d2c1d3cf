"""Explicit schemas for the stored tables. Schema inference is never used.

Column names follow the payroll office's Spanish terminology; see the glossary in the README.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from paytally.slicing import (
    HashPartitioning,
    MonthPartitioning,
    PeriodPartitioning,
    SheetPartitioning,
    Partitioning,
)

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Key columns that may be stored with padding and are always trimmed before comparison.
PADDED_KEYS = (
    "quincena",
    "real_quincena",
    "mes",
    "nombre_nomina",
    "subprograma",
    "identificador",
    "num_cuenta",
)

# Sheet names for transfer files, daily and monthly statements, and cheque registers and listings.
BANK_SHEETS = ("DISPERSION", "MOVIMIENTOS", "TEXTO", "CHEQUES", "LISTADO")

_RUN_PARTITIONING = Partitioning("ctrl_idx", "ctrl_idx")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: column names, SQL types, and SQL defaults for missing columns."""

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    slicing: Partitioning | None = None
    # Name of the folder shared by tables that are written in a single pass.
    family: str | None = None

    @property
    def folder(self) -> str:
        return self.family or self.name

    @property
    def partition_columns(self) -> dict[str, str]:
        table_partition = {"table": "string"} if self.family else {}
        return table_partition | (
            {self.slicing.column: "bigint"} if self.slicing else {}
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema, matching columns by name.

        Missing columns are filled with their defaults. Unknown columns raise `ValueError`.
        """
        input_columns = set(df.columns)
        if unknown_columns := sorted(input_columns - set(self.columns)):
            raise ValueError(
                f"table {self.name} has no column {', '.join(unknown_columns)}"
            )
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else self.defaults.get(name, 'NULL')} AS {data_type})"
                f" AS {name}"
                for name, data_type in self.columns.items()
            )
        )


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


PERSONAL_FIELDS = {
    **_text("nombre", "apellido_1", "apellido_2", "curp", "id_legal", "id_sexo"),
    "fec_nac": "date",
    "fec_alta_empleado": "date",
    "fec_antiguedad": "date",
    "numero_ss": "string",
    "dias_lab": "int",
    "id_reg_issste": "string",
    "ahorr_soli_porc": "double",
    **_text(
        "estado", "deleg_municip", "poblacion", "colonia", "direccion", "codigo_postal"
    ),
    **_text(
        "num_interior",
        "num_exterior",
        "calle",
        "n_delegacion_municipio",
        "ent_federativa",
    ),
    "n_puesto": "string",
}
POSITION_FIELDS = {
    **_text(
        "id_unidad_adm", "id_subunidad", "id_direccion_adm", "id_subdireccion", "id_jud"
    ),
    **_text(
        "id_oficina", "id_tipo_nomina", "id_universo", "id_nivel_salarial", "id_puesto"
    ),
    **_text("id_turno", "id_plaza", "id_zona_pagadora", "id_banco", "num_cuenta"),
    **_text("sit_plaza_emp", "id_sindicato"),
}
EMPLOYEE_FIELDS = {**PERSONAL_FIELDS, **POSITION_FIELDS}
PAY_AMOUNTS = dict.fromkeys(("percepciones", "deducciones", "liquido"), MONEY)
BUDGET_CODES = _text(
    "id_programa", "id_prog_especial", "id_activ_inst", "id_grado", "id_sector"
)
LINE_DATES = dict.fromkeys(("fec_inicio_p", "fec_fin_p", "fec_imputacion"), "date")
LOAN_CODES = _text("id_tipo_prestamo", "id_subtipo_prestamo")

_PERIOD_COLUMNS = {"anio": "int", "quincena": "string"}
_TRANSFER_STATUS_COLUMNS = {"pago_trf": "boolean", "referencia": "string"}
# Source file and row number of each loaded record; null for pre-existing records.
_LINEAGE_COLUMNS = {"ruta": "string", "fila": "int"}
_LINE_KEY_COLUMNS = {
    "fila": "bigint",
    "ctrl_idx": "bigint",
    "key_quincena": "bigint",
    "id_empleado": "bigint",
    "no_linea": "int",
}
_PAYSLIP_LINES_TYPE = f"array<struct<no_linea:int,id_concepto:bigint,nombre_concepto:string,valor:{MONEY}>>"

# Catalogs.

CALENDAR = Table(
    "cat_quincena",
    {**_PERIOD_COLUMNS, "mes": "string", "fecha_ini": "date", "fecha_fin": "date"},
)
CLASSES = Table("cat_universo", _text("id_universo", "nombre_nomina"))
CONCEPTS = Table(
    "cat_conceptos",
    {"id_concepto": "bigint", "nombre_concepto": "string", "added_by": "bigint"},
)

# Staging tables.

SHEETS = Table(
    "hojas",
    {
        **_text("ruta", "hoja"),
        "fila": "int",
        "ctrl_idx": "bigint",
        "celdas": "array<string>",
    },
    slicing=SheetPartitioning(*BANK_SHEETS),
)
DETAIL = Table(
    "detalle",
    {
        "fila": "bigint",
        "ctrl_idx": "bigint",
        "id_empleado": "bigint",
        "no_linea": "int",
        **_text(*LINE_DATES),
        "id_concepto": "bigint",
        "nombre_concepto": "string",
        "valor": MONEY,
        "id_concepto1": "bigint",
        "nombre_concepto1": "string",
        **LOAN_CODES,
        "valor1": MONEY,
        "fec_pago": "string",
        **BUDGET_CODES,
    },
    slicing=_RUN_PARTITIONING,
)

# Payroll.

RUNS = Table(
    "nomina_idx",
    {
        "ctrl_idx": "bigint",
        **_PERIOD_COLUMNS,
        "nombre_nomina": "string",
        "reg_cancelado": "boolean",
        "carga_completa": "boolean",
        "fin_carga": "timestamp",
        "fec_pago": "date",
        "codigoerror": "int",
        "desc_extraor": "string",
    },
    defaults={"reg_cancelado": "false", "carga_completa": "false"},
)
EMPLOYEES = Table(
    "empleados",
    {
        "id_empleado": "bigint",
        **EMPLOYEE_FIELDS,
        "activo": "boolean",
        "fecha_baja": "date",
        "added_by": "bigint",
        "terminated_by": "bigint",
    },
    slicing=HashPartitioning("id_empleado"),
)
CHANGE_LOG = Table(
    "bitacora",
    {
        "ctrl_idx": "bigint",
        "id_empleado": "bigint",
        **_text("campo", "valor_inicial", "valor_final"),
    },
    slicing=_RUN_PARTITIONING,
)
TOTALS = Table(
    "empleados_totales",
    {
        "key_quincena": "bigint",
        "ctrl_idx": "bigint",
        **_PERIOD_COLUMNS,
        "id_empleado": "bigint",
        **PAY_AMOUNTS,
        "fec_pago": "date",
        **BUDGET_CODES,
        **_TRANSFER_STATUS_COLUMNS,
    },
    defaults={"pago_trf": "false"},
    slicing=_RUN_PARTITIONING,
)
EARNINGS = Table(
    "percepciones_empleado",
    {**_LINE_KEY_COLUMNS, "id_concepto": "bigint", "valor": MONEY, **LINE_DATES},
    slicing=_RUN_PARTITIONING,
    family="pay_lines",
)
DEDUCTIONS = Table(
    "deducciones_empleado",
    {
        **_LINE_KEY_COLUMNS,
        "id_concepto1": "bigint",
        **LOAN_CODES,
        "valor1": MONEY,
        **LINE_DATES,
    },
    slicing=_RUN_PARTITIONING,
    family="pay_lines",
)
FEES = Table(
    "honorarios",
    {
        "ctrl_idx": "bigint",
        **_text("identificador", "unidad_administrativa", "subprograma"),
        **_text("nombre_empleado", "nombre_puesto"),
        "folio": "bigint",
        "fecha_pago": "date",
        "concepto_1_id": "bigint",
        "valor_concepto_1": MONEY,
        "concepto_2_id": "bigint",
        "valor_concepto_2": MONEY,
        **_text("desc_concepto1", "desc_concepto2"),
        **PAY_AMOUNTS,
        **_TRANSFER_STATUS_COLUMNS,
    },
    defaults={"pago_trf": "false"},
    slicing=_RUN_PARTITIONING,
)

# Payments and bank.

TRANSFERS = Table(
    "dispersion",
    {
        "id": "bigint",
        "id_empleado": "bigint",
        "num_cuenta": "string",
        "monto": MONEY,
        **_text("nota_desc", "emp_nombre"),
        "ctrl_id": "bigint",
        **_PERIOD_COLUMNS,
        "real_quincena": "string",
        "is_employee": "boolean",
        **_LINEAGE_COLUMNS,
    },
    slicing=PeriodPartitioning(),
)
# Per-batch summary of stored transfers, used by loads. Includes batches without control totals.
BATCH_SUMMARIES = Table(
    "batch_summaries",
    {
        "ctrl_id": "bigint",
        **_PERIOD_COLUMNS,
        "transfers": "bigint",
        "amount": MONEY_SUM,
        "last_id": "bigint",
    },
)
TRANSFER_BATCHES = Table(
    "ctrl_dispersion",
    {
        "ctrl_id": "bigint",
        "ruta": "string",
        **_PERIOD_COLUMNS,
        "total_empleados": "bigint",
        "total_monto": MONEY_SUM,
        "total_no_emp": "bigint",
        "monto_no_emp": MONEY_SUM,
        "total_descs": "bigint",
    },
)
CHEQUES = Table(
    "t_cheques",
    {
        "num_cheque": "bigint",
        "ctrl_idx": "bigint",
        "id_empleado": "bigint",
        "num_poliza": "bigint",
        "id_honorarios": "bigint",
        "monto": MONEY,
        "fec_cheque": "date",
        "estado": "string",
        **_LINEAGE_COLUMNS,
    },
    defaults={"id_honorarios": "0", "estado": "'creado'"},
    slicing=MonthPartitioning("fec_cheque"),
)
MOVEMENTS = Table(
    "edocta",
    {
        "fecha_op": "date",
        "fecha_val": "date",
        "movto": "bigint",
        **_text("codigo", "concepto"),
        "cargo": MONEY,
        "abono": MONEY,
        "saldo": MONEY,
        "cheque": "bigint",
        **_text("cuenta_pago", "nombre_benef"),
        "ctrl_idx": "bigint",
        "nombre_nomina": "string",
        **_LINEAGE_COLUMNS,
    },
    defaults={"cuenta_pago": "''", "nombre_benef": "''", "ctrl_idx": "0"},
    # Partition the few credits separately so that linking them to payrolls does not touch debits.
    slicing=MonthPartitioning("fecha_val", apart="abono != 0"),
)
# The latest movement per cheque number within each incremental update.
CHEQUE_EVENTS = Table(
    "cheque_events",
    {
        "num_cheque": "bigint",
        "fecha_val": "date",
        "movto": "bigint",
        "is_return": "boolean",
    },
)
REISSUES = Table(
    "reissued_cheques",
    {
        **dict.fromkeys(("ctrl_idx", "id_empleado", "id_honorarios"), "bigint"),
        "monto": MONEY,
        "reason": "string",
        "old_cheque": "bigint",
        "num_cheque": "bigint",
        "fec_cheque": "date",
    },
)
# Manually entered movements that supplement the bank statements.
MANUAL_MOVEMENTS = Table("edocta_anexo", MOVEMENTS.columns, MOVEMENTS.defaults)
CHEQUE_LISTINGS = Table(
    "cheque_listings",
    {
        **_LINEAGE_COLUMNS,
        "nombre": "string",
        "celdas": "array<string>",
        "columnas": "array<string>",
    },
)
RECOVERIES = Table(
    "payments_to_recover",
    {
        "ctrl_idx": "bigint",
        "action": "string",
        "reference": "bigint",
        "id_empleado": "bigint",
        "amount": MONEY_SUM,
    },
)

# Logs.

FILE_LOG = Table(
    "edocta_idx",
    {
        **_text("ruta", "tipo_carga"),
        **_PERIOD_COLUMNS,
        "codigoerror": "int",
        "rows_loaded": "bigint",
        "reg_cancelado": "boolean",
        "carga_completa": "boolean",
        "user_carga": "string",
        "fecha_carga": "timestamp",
        "real_quincena": "string",
        "checksum": "bigint",
    },
)
LOAD_REQUESTS = Table(
    "load_requests",
    {
        **_text("user_carga", "tipo_carga", "ruta"),
        **_PERIOD_COLUMNS,
        **_text("real_quincena"),
    },
)
ZEROED_AMOUNTS = Table(
    "zeroed_amounts", {**_LINEAGE_COLUMNS, **_text("campo", "raw_value")}
)
RUN_LOG = Table(
    "run_outcomes", {"step": "string", "ctrl_idx": "bigint", "codigoerror": "int"}
)
REPAIRS = Table(
    "repaired_runs",
    {"ctrl_idx": "bigint", "new_ctrl_idx": "bigint", "checksum": "decimal(38,0)"},
)
WARNINGS = Table(
    "sheet_warnings",
    {**_text("ruta", "hoja", "check_name"), "codigoerror": "int", "detail": "string"},
)
QUARANTINE = Table(
    "quarantine",
    {
        **_text("source", "ruta"),
        "fila": "bigint",
        "ctrl_idx": "bigint",
        **_text("campo", "raw_value"),
    },
)

# Derived tables.

PAYSLIPS = Table(
    "payslips",
    {
        "id_empleado": "bigint",
        "full_name": "string",
        "fec_pago": "date",
        "liquido": MONEY,
        "earnings": _PAYSLIP_LINES_TYPE,
        "deductions": _PAYSLIP_LINES_TYPE,
        "ctrl_idx": "bigint",
    },
    slicing=_RUN_PARTITIONING,
)
POSITION_HISTORY = Table(
    "position_history",
    {
        "id_empleado": "bigint",
        "version": "int",
        "from_ctrl_idx": "bigint",
        "to_ctrl_idx": "bigint",
        **_text(
            "id_unidad_adm",
            "id_universo",
            "id_nivel_salarial",
            "id_puesto",
            "num_cuenta",
        ),
    },
)
CHEQUES_NEEDED = Table(
    "cheques_needed",
    {
        "ctrl_idx": "bigint",
        **_PERIOD_COLUMNS,
        "needed": "bigint",
        "needed_in_period": "bigint",
    },
)
UNDATED_EARNINGS = Table(
    "undated_earnings", {**_PERIOD_COLUMNS, "lines": "bigint", "amount": MONEY_SUM}
)
TRANSFER_SKETCHES = Table(
    "transfer_sketches",
    {
        **_PERIOD_COLUMNS,
        "transfers": "bigint",
        "payees": "binary",
        "accounts": "binary",
    },
)
