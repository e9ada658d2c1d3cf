"""Reference SQL for the expected output of the employee master jobs. See `shared_sql`."""

from collections.abc import Mapping

from paytally.operators.workforce import TRACKED_CODES
from paytally.plans import shared_sql as sql
from paytally.plans.intake_sql import ID_VIOLATIONS
from paytally.tables import EMPLOYEE_FIELDS, PERSONAL_FIELDS, POSITION_FIELDS


def _build_change_log_sql(fields: Mapping[str, str]) -> str:
    def cast_to_string(expr: str, data_type: str) -> str:
        if data_type == "double":
            return rf"regexp_replace({expr}::varchar, '\.0$', '')"
        return sql.cell(f"{expr}::varchar")

    value_pairs_sql = " UNION ALL ".join(
        f"""SELECT ctrl_idx, id_empleado, '{name}' AS campo,
            {cast_to_string(f"e.{name}", data_type)} AS valor_inicial, {cast_to_string(f"r.{name}", data_type)} AS valor_final
        FROM accepted r JOIN empleados e USING (id_empleado)"""
        for name, data_type in fields.items()
    )
    return f"""
WITH {sql.RUNS}, {sql.roster(fields)}, {ID_VIOLATIONS},
accepted AS (
    SELECT * FROM roster ANTI JOIN id_faults USING (ctrl_idx) ANTI JOIN (
        SELECT ctrl_idx FROM roster_cells WHERE NOT list_has_all(names, {["id_empleado", *fields]})
    ) USING (ctrl_idx)
    WHERE state = 'pending' AND run_type IN ('Compuesta', 'Extraordinarios')
)
SELECT * FROM ({value_pairs_sql}) WHERE valor_inicial <> valor_final"""


PERSONAL_CHANGES = _build_change_log_sql(PERSONAL_FIELDS)
POSITION_CHANGES = _build_change_log_sql(POSITION_FIELDS)

MASTER_WITH_HIRES = f"""
WITH {sql.RUNS}, {sql.roster(EMPLOYEE_FIELDS)}
SELECT * REPLACE ({sql.trim("num_cuenta")} AS num_cuenta), NULL::bigint AS added_by FROM empleados
UNION ALL
SELECT id_empleado, {", ".join(EMPLOYEE_FIELDS)}, true, NULL, ctrl_idx
FROM roster ANTI JOIN empleados USING (id_empleado)
WHERE state = 'pending' AND run_type NOT IN ('Finiquitos', 'Extraordinarios', 'Honorarios')
QUALIFY row_number() OVER (PARTITION BY id_empleado ORDER BY ctrl_idx, ruta, fila) = 1"""

TERMINATIONS = f"""
WITH {sql.RUNS}, {sql.CALENDAR}, {sql.roster()},
leavers AS (
    SELECT id_empleado, min(ctrl_idx) AS ctrl_idx FROM roster JOIN empleados USING (id_empleado)
    WHERE activo AND state = 'pending' AND run_type = 'Finiquitos' GROUP BY ALL
)
SELECT id_empleado, activo AND ctrl_idx IS NULL AS activo,
    CASE WHEN ctrl_idx IS NULL THEN fecha_baja ELSE coalesce(fecha_fin, current_date) END
        AS fecha_baja,
    ctrl_idx AS terminated_by
FROM empleados LEFT JOIN leavers USING (id_empleado) LEFT JOIN runs USING (ctrl_idx)
LEFT JOIN calendar USING (anio, quincena)"""


def _newest(name: str, data_type: str) -> str:
    stored_value = (
        sql.trim(f"any_value(e.{name})")
        if data_type == "string"
        else f"any_value(e.{name})"
    )
    latest_value = (
        f"last(r.{name} ORDER BY ctrl_idx, ruta, fila) FILTER (r.{name} IS NOT NULL)"
    )
    return f"coalesce(CASE WHEN {stored_value}::varchar <> '' THEN {latest_value} END, {stored_value}) AS {name}"


UPDATED_MASTER = f"""
WITH {sql.RUNS}, {sql.roster(EMPLOYEE_FIELDS)}
SELECT e.id_empleado, {", ".join(_newest(*field) for field in EMPLOYEE_FIELDS.items())},
    activo, fecha_baja
FROM empleados e LEFT JOIN roster r ON r.id_empleado = e.id_empleado AND activo
    AND state = 'pending' AND run_type IN ('Compuesta', 'Extraordinarios')
GROUP BY e.id_empleado, activo, fecha_baja"""

ABSENT_EMPLOYEES = f"""
WITH {sql.RUNS}, {sql.roster()}
SELECT r.ctrl_idx, e.id_empleado, id_unidad_adm, (
    SELECT max(fec_pago) FROM empleados_totales t JOIN live USING (ctrl_idx)
    WHERE t.id_empleado = e.id_empleado
) AS last_paid
FROM (SELECT DISTINCT ctrl_idx FROM roster WHERE state = 'pending' AND run_type = 'Compuesta') r,
    empleados e
WHERE activo AND NOT EXISTS (
    SELECT 1 FROM roster s WHERE s.ctrl_idx = r.ctrl_idx AND s.id_empleado = e.id_empleado
)"""

HEADCOUNTS = f"""
WITH {sql.CALENDAR}
SELECT anio, quincena, id_unidad_adm,
    count(*) FILTER (activo OR fecha_baja >= fecha_fin) AS active,
    count(*) FILTER (NOT activo AND fecha_baja < fecha_fin) AS inactive,
    count(*) FILTER ((activo OR fecha_baja >= fecha_fin)
        AND (fec_alta_empleado IS NULL OR fec_alta_empleado <= fecha_fin)) AS on_staff,
    count(*) FILTER (fec_alta_empleado BETWEEN fecha_ini AND fecha_fin) AS hired,
    count(*) FILTER (NOT activo AND fecha_baja BETWEEN fecha_ini AND fecha_fin) AS leavers
FROM calendar, empleados GROUP BY ALL"""

DIRECTORY = f"""
SELECT id_empleado, if(activo, 'active', 'inactive') AS status, fecha_baja, apellido_1, apellido_2,
    nombre, {", ".join(POSITION_FIELDS)}
FROM (SELECT * REPLACE ({sql.trim("num_cuenta")} AS num_cuenta) FROM empleados)"""

_FORWARD_FILLED_CODES = ", ".join(
    f"{code}: last_value({code} IGNORE NULLS) OVER career" for code in TRACKED_CODES
)
_EMPLOYEE_HISTORY_WINDOW = (
    "WINDOW career AS (PARTITION BY id_empleado ORDER BY ctrl_idx)"
)

POSITION_HISTORY = f"""
WITH {sql.RUNS}, {sql.roster(TRACKED_CODES)},
observed AS (
    SELECT * FROM roster WHERE state <> 'cancelled' AND run_type IN ('Compuesta', 'Extraordinarios')
    QUALIFY row_number() OVER (PARTITION BY ctrl_idx, id_empleado ORDER BY ruta, fila) = 1
),
carried AS (SELECT id_empleado, ctrl_idx, {{{_FORWARD_FILLED_CODES}}} AS codes FROM observed {_EMPLOYEE_HISTORY_WINDOW}),
versions AS (SELECT * FROM carried {_EMPLOYEE_HISTORY_WINDOW} QUALIFY codes IS DISTINCT FROM lag(codes) OVER career)
SELECT id_empleado, (row_number() OVER career)::int AS version, ctrl_idx AS from_ctrl_idx,
    lead(ctrl_idx) OVER career AS to_ctrl_idx, codes.*
FROM versions {_EMPLOYEE_HISTORY_WINDOW}"""
