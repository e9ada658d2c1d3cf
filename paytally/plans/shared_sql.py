"""Shared SQL fragments for the `*_sql` reference queries, which define each job's expected output.

The queries run in DuckDB, with the opening tables as views. They implement each definition
literally and are not optimized for scale, so tests can validate the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from paytally.tables import EMPLOYEE_FIELDS, MONEY, PAY_AMOUNTS

_TIME = r"( +\d\d?:\d.*)?"


def trim(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def cell(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def number(text: str, group: int = 0) -> str:
    return rf"nullif(regexp_extract({trim(text)}, '^([+-]?\d+)(\.\d+)?$', {group}), '')"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    return f"try_cast({number(text, group=1)} AS {data_type})"


def money(text: str) -> str:
    return f"try_cast({number(text)} AS {MONEY})"


def parse_bank_amount(text: str) -> str:
    return money(f"replace({text}, ',', '')")


def parse_iso_date(text: str) -> str:
    return rf"try_cast(regexp_extract({trim(text)}, '^(\d{{4}}-\d\d?-\d\d?){_TIME}$', 1) AS date)"


def dmy(text: str, century: str = "") -> str:
    year_pattern = rf"\d{{{4 - len(century)}}}"
    date_text = rf"regexp_extract({trim(text)}, '^(\d\d?(/\d\d?/|-\d\d?-){year_pattern}){_TIME}$', 1)"
    return rf"try_cast(regexp_replace({date_text}, '(\d+).(\d+).(\d+)', '{century}\3-\2-\1') AS date)"


def pay_date(text: str) -> str:
    return f"coalesce({dmy(text)}, {dmy(text, century='20')})"


def parse_as_type(text: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return f"try_cast({number(text)} AS double)"
    return {"string": cell, "date": dmy, MONEY: money}[data_type](text)


def format_amount(amount: str) -> str:
    text = rf"""(CASE WHEN {amount} < 0 THEN '-' ELSE '' END
        || regexp_replace(format('{{:,}}', trunc(abs({amount}))::hugeint), '^0$', '')
        || right(({amount})::decimal(38,2)::varchar, 3))"""
    return f"lpad({text}, greatest(14, length({text}))::int, ' ')"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::decimal(28,2)"


def parse_cheque_number(text: str) -> str:
    suffix = f"substr({text}, strpos({text}, ':') + 1)"
    return f"CASE WHEN contains({text}, ':') THEN {parse_integer(suffix)} ELSE 0 END"


def roster(fields: Iterable[str] = ()) -> str:
    """Build the `roster` CTE: typed rows with a parseable id, joined to runs. Requires RUNS."""
    column_types = {"id_empleado": "bigint", **EMPLOYEE_FIELDS, **PAY_AMOUNTS}
    columns = ", ".join(
        f"""{parse_as_type(f"celdas[list_position(names, '{name}')]", column_types[name])} AS {name}"""
        for name in ("id_empleado", *fields)
    )
    return f"""{ROSTER_CELLS},
roster AS (
    SELECT * FROM (SELECT ruta, fila, ctrl_idx, {columns} FROM roster_cells WHERE fila >= 2)
    JOIN runs USING (ctrl_idx) WHERE id_empleado IS NOT NULL
)"""


RUNS = f"""
runs AS (
    SELECT ctrl_idx, anio, {trim("quincena")} AS quincena, {trim("nombre_nomina")} AS run_type,
        fec_pago AS run_pay_date,
        CASE WHEN reg_cancelado THEN 'cancelled' WHEN carga_completa THEN 'live'
            ELSE 'pending' END AS state
    FROM nomina_idx
),
live AS (SELECT * FROM runs WHERE state = 'live'),
pending AS (SELECT * FROM runs WHERE state = 'pending')"""

CALENDAR = f"""
calendar AS (
    SELECT anio, {trim("quincena")} AS quincena, {trim("mes")} AS mes, fecha_ini, fecha_fin
    FROM cat_quincena
)"""

ROSTER_CELLS = f"""
roster_cells AS (
    SELECT s.*, coalesce(list_transform(h.celdas, lambda c: lower({trim("c")})), []) AS names
    FROM hojas s LEFT JOIN hojas h ON h.ruta = s.ruta AND h.hoja = s.hoja AND h.fila = 1
    WHERE s.hoja = 'PLANTILLA'
)"""

PAYEES = f"""
payees AS (
    SELECT 'employee' AS source, ctrl_idx, id_empleado, percepciones, deducciones, liquido, fec_pago
    FROM empleados_totales
    UNION ALL
    SELECT 'contractor', ctrl_idx, {parse_integer("identificador")}, percepciones, deducciones, liquido,
        fecha_pago
    FROM honorarios
)"""

TRANSFERS = f"""
transfers AS (
    SELECT id, ctrl_id, id_empleado, {trim("num_cuenta")} AS num_cuenta, monto, nota_desc, anio,
        {trim("quincena")} AS batch_period, {trim("coalesce(real_quincena, quincena)")} AS quincena,
        coalesce(id_empleado IN (SELECT id_empleado FROM empleados WHERE activo), false)
            AS is_employee
    FROM dispersion
)"""

VALID_CHEQUES = """
valid_cheques AS (SELECT * FROM t_cheques WHERE estado IS DISTINCT FROM 'cancelado')"""

CHEQUE_EVENTS = """
cheque_events AS (
    SELECT *, codigo IN ('874', '438') AS is_return
    FROM edocta WHERE cheque <> 0 AND codigo IN ('875', '439', '874', '438')
)"""

PAY_LINES = """
sides AS (
    SELECT 'earning' AS side, fila, ctrl_idx, id_empleado, no_linea, id_programa,
        id_concepto, nombre_concepto, valor
    FROM detalle
    UNION ALL
    SELECT 'deduction', fila, ctrl_idx, id_empleado, no_linea, id_programa,
        id_concepto1, nombre_concepto1, valor1
    FROM detalle
)"""

PAYROLL_STAR = f"""{RUNS},
star AS (
    SELECT ctrl_idx, r.anio, r.quincena, id_empleado, t.fec_pago, t.liquido,
        CASE WHEN run_type = 'Compuesta' THEN {trim("u.nombre_nomina")} ELSE run_type END AS nomina
    FROM empleados_totales t JOIN live r USING (ctrl_idx) JOIN empleados USING (id_empleado)
    JOIN cat_universo u USING (id_universo)
)"""

PAYROLL_TOTALS = f"""{PAYROLL_STAR},
totals AS (
    SELECT *, row_number() OVER (ORDER BY source DESC, ctrl_idx, nomina, fec_pago) AS priority
    FROM (
        SELECT 'employee' AS source, ctrl_idx, fec_pago, nomina, count(*) AS payees,
            sum(liquido)::decimal(28,2) AS liquido
        FROM star GROUP BY ALL
        UNION ALL
        SELECT 'contractor', ctrl_idx, fecha_pago, {trim("subprograma")}, count(*),
            sum(liquido)::decimal(28,2)
        FROM honorarios JOIN live USING (ctrl_idx) GROUP BY ALL
    )
)"""

# Join condition that matches payroll total `t` to bank movement `m`.
DEPOSIT_MATCH_CONDITION = """m.cheque = 0 AND m.abono = t.liquido
    AND m.fecha_val BETWEEN t.fec_pago - 15 AND t.fec_pago + 5"""


def _cell_by_header(header: str) -> str:
    return f"celdas[list_position(names, '{header}')]"


DAILY = f"""
daily_files AS (
    SELECT *, CASE WHEN width <> 7 THEN 725 WHEN NOT list_has_all(coalesce(names, []), [
        'NUMERO DE CUENTA', 'FECHA DE OPERACION', 'FECHA DE APLICACION', 'CONCEPTO', 'IMPORTE',
        'SALDO', 'MOVIMIENTO']) THEN 726 ELSE 0 END AS fault
    FROM (
        SELECT ruta, hoja, max(len(celdas)) AS width,
            any_value(list_transform(celdas, lambda c: {trim("c")})) FILTER (fila = 1) AS names
        FROM hojas WHERE hoja = 'MOVIMIENTOS' GROUP BY ALL
    )
),
daily AS (
    SELECT ruta, hoja, fila, {cell(_cell_by_header("NUMERO DE CUENTA"))} AS account,
        {parse_iso_date(_cell_by_header("FECHA DE OPERACION"))} AS fecha_op,
        {parse_iso_date(_cell_by_header("FECHA DE APLICACION"))} AS fecha_val,
        {parse_integer(_cell_by_header("MOVIMIENTO"))} AS movto, {cell(_cell_by_header("CONCEPTO"))} AS concepto,
        {parse_bank_amount(_cell_by_header("IMPORTE"))} AS importe, {parse_bank_amount(_cell_by_header("SALDO"))} AS saldo
    FROM hojas JOIN daily_files USING (ruta, hoja)
    WHERE fault = 0 AND fila >= 2 AND fecha_op IS NOT NULL
)"""


def _fixed_width_field(start: int, width: int, default: str = "") -> str:
    return f"coalesce({cell(f'substr(celdas[1], {start}, {width})')}, '{default}')"


MONTHLY = f"""
monthly_lines AS (
    SELECT ruta, hoja, fila, {parse_iso_date(_fixed_width_field(1, 11))} AS fecha_op, {parse_iso_date(_fixed_width_field(12, 11))} AS fecha_val,
        {parse_integer(_fixed_width_field(23, 13, "0"))} AS movto, {_fixed_width_field(36, 8)} AS codigo,
        {_fixed_width_field(44, 39)} AS concepto, {parse_bank_amount(_fixed_width_field(83, 23, "0"))} AS cargo,
        {parse_bank_amount(_fixed_width_field(106, 23, "0"))} AS abono, {parse_bank_amount(_fixed_width_field(129, 23))} AS saldo
    FROM hojas WHERE hoja = 'TEXTO'
),
monthly AS (SELECT *, abono::decimal(28,2) - cargo AS importe FROM monthly_lines
    WHERE fecha_op IS NOT NULL)"""
