"""Reference SQL for the output of the payroll load jobs. See `shared_sql`."""

from paytally.plans import shared_sql as sql
from paytally.tables import BUDGET_CODES, LINE_DATES, PAY_AMOUNTS

# Any unused values would be valid surrogate keys; these match the ones the load job assigns.
NEW_TOTALS = f"""
WITH {sql.RUNS}, {sql.roster(PAY_AMOUNTS)},
first_lines AS (
    SELECT * FROM detalle
    QUALIFY row_number() OVER (PARTITION BY ctrl_idx, id_empleado ORDER BY fila) = 1
),
built AS (
    SELECT ctrl_idx, anio, quincena, id_empleado, percepciones, deducciones, liquido,
        {sql.pay_date("d.fec_pago")} AS fec_pago, {", ".join(BUDGET_CODES)}
    FROM roster r LEFT JOIN first_lines d USING (ctrl_idx, id_empleado)
    WHERE state = 'pending' AND run_type <> 'Honorarios'
    QUALIFY row_number() OVER (PARTITION BY ctrl_idx, id_empleado ORDER BY ruta, r.fila) = 1
),
keyed AS (
    SELECT (SELECT coalesce(max(key_quincena), 0) FROM empleados_totales)
        + row_number() OVER (ORDER BY ctrl_idx, id_empleado) AS key_quincena, *
    FROM built
),
dates AS (SELECT ctrl_idx, first(fec_pago ORDER BY id_empleado) AS paid FROM built GROUP BY ALL)
SELECT keyed.* FROM keyed JOIN dates USING (ctrl_idx) SEMI JOIN detalle USING (ctrl_idx)
WHERE NOT EXISTS (SELECT 1 FROM live WHERE run_pay_date = paid)"""

EARNINGS_AND_DEDUCTIONS = f"""
SELECT fila, side, ctrl_idx, (
        SELECT min(key_quincena) FROM empleados_totales t
        WHERE t.ctrl_idx = d.ctrl_idx AND t.id_empleado = d.id_empleado
    ) AS key_quincena, id_empleado, no_linea,
    if(side = 'earning', id_concepto, id_concepto1) AS id_concepto,
    if(side = 'earning', NULL, id_tipo_prestamo) AS id_tipo_prestamo,
    if(side = 'earning', NULL, id_subtipo_prestamo) AS id_subtipo_prestamo,
    if(side = 'earning', valor, valor1) AS valor,
    {", ".join(f"{sql.dmy(col_name)} AS {col_name}" for col_name in LINE_DATES)}
FROM detalle d, unnest(['earning', 'deduction']) AS s(side)
WHERE ctrl_idx IN (SELECT ctrl_idx FROM empleados_totales)"""


def _unknown_concepts_sql(concept_col: str) -> str:
    is_unknown = (
        f"{concept_col} IS NOT NULL AND NOT list_contains(listed, {concept_col})"
    )
    return (
        f"list_sort(coalesce(list(DISTINCT {concept_col}) FILTER ({is_unknown}), []))"
    )


STRICT_OUTCOMES = f"""
WITH per_run AS (
    SELECT ctrl_idx, {_unknown_concepts_sql("id_concepto")} AS unknown_earnings,
        {_unknown_concepts_sql("id_concepto1")} AS unknown_deductions, count(*) AS lines,
        {sql.total("valor")} AS earned, {sql.total("valor1")} AS deducted
    FROM detalle, (SELECT coalesce(list(id_concepto), []) AS listed FROM cat_conceptos)
    GROUP BY ctrl_idx
)
SELECT ctrl_idx,
    CASE WHEN ctrl_idx NOT IN (SELECT ctrl_idx FROM empleados_totales) THEN 707
        WHEN len(unknown_earnings) > 0 THEN 708 WHEN len(unknown_deductions) > 0 THEN 709
        ELSE 0 END AS codigoerror,
    unknown_earnings, unknown_deductions, lines * accepted AS lines_loaded,
    (earned * accepted)::decimal(28,2) AS earnings,
    (deducted * accepted)::decimal(28,2) AS deductions
FROM (
    SELECT *, (ctrl_idx IN (SELECT ctrl_idx FROM empleados_totales)
        AND len(unknown_earnings) + len(unknown_deductions) = 0)::int AS accepted
    FROM per_run
)"""

NEW_FEES = f"""
WITH {sql.RUNS},
listed AS (
    SELECT ctrl_idx, ruta, hoja, celdas AS c, {sql.cell("celdas[3]")} AS identificador
    FROM (SELECT * REPLACE (min(ctrl_idx) OVER (PARTITION BY ruta) AS ctrl_idx) FROM hojas)
    JOIN pending USING (ctrl_idx)
    WHERE run_type = 'Honorarios' AND fila >= 11 AND identificador IS NOT NULL
),
refused AS (
    SELECT ctrl_idx FROM listed GROUP BY ctrl_idx, ruta
    HAVING count(*) FILTER (hoja = 'POSTNOMINA') <> count(*) FILTER (hoja = 'ANEXO I')
)
SELECT ctrl_idx, identificador, {sql.cell("a.c[1]")} AS unidad_administrativa,
    {sql.cell("a.c[2]")} AS subprograma, {sql.cell("a.c[4]")} AS nombre_empleado,
    {sql.cell("a.c[5]")} AS nombre_puesto, {sql.parse_integer("a.c[6]")} AS folio,
    {sql.dmy("a.c[7]")} AS fecha_pago, {sql.parse_integer("a.c[8]")} AS concepto_1_id,
    {sql.money("a.c[10]")} AS valor_concepto_1, {sql.parse_integer("a.c[11]")} AS concepto_2_id,
    {sql.money("a.c[13]")} AS valor_concepto_2, {sql.cell("a.c[9]")} AS desc_concepto1,
    {sql.cell("a.c[12]")} AS desc_concepto2, {sql.money("b.c[10]")} AS percepciones,
    {sql.money("b.c[11]")} AS deducciones, {sql.money("b.c[12]")} AS liquido
FROM listed a JOIN listed b USING (ctrl_idx, ruta, identificador)
WHERE a.hoja = 'POSTNOMINA' AND b.hoja = 'ANEXO I' AND ctrl_idx NOT IN (FROM refused)"""

_NEXT_CATALOG = f"""{sql.PAY_LINES},
next_catalog AS (
    SELECT id_concepto, nombre_concepto, NULL::bigint AS added_by FROM cat_conceptos
    UNION ALL
    SELECT id_concepto, {sql.cell("nombre_concepto")} AS name, ctrl_idx
    FROM sides ANTI JOIN cat_conceptos USING (id_concepto)
    WHERE id_concepto IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_concepto ORDER BY ctrl_idx, side DESC, fila) = 1
)"""

NEXT_CATALOG = f"WITH {_NEXT_CATALOG} SELECT * FROM next_catalog"

OFF_CYCLE_DESCRIPTIONS = f"""
WITH {sql.RUNS}, {_NEXT_CATALOG}
SELECT ctrl_idx, id_concepto, nombre_concepto AS desc_extraor
FROM runs LEFT JOIN (
    SELECT ctrl_idx, first(id_concepto ORDER BY fila) AS id_concepto FROM detalle GROUP BY ALL
) USING (ctrl_idx) LEFT JOIN next_catalog USING (id_concepto)
WHERE run_type = 'Extraordinarios'"""
