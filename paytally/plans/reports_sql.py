"""Reference SQL for the output of the report jobs. See `shared_sql`."""

from paytally.plans import shared_sql as sql

_REPORT_LINES_CTES = f"""{sql.RUNS}, {sql.CALENDAR}, {sql.TRANSFERS},
people AS (
    SELECT true AS on_staff, ctrl_idx, id_empleado, apellido_1, apellido_2, nombre,
        {sql.trim("nombre_nomina")} AS nombre_nomina, liquido, fec_pago
    FROM empleados_totales LEFT JOIN empleados USING (id_empleado)
    LEFT JOIN cat_universo USING (id_universo)
    UNION ALL
    SELECT false, ctrl_idx, {sql.parse_integer("identificador")}, {sql.trim("nombre_empleado")}, '', '',
        {sql.trim("subprograma")}, liquido, fecha_pago
    FROM honorarios
),
lines AS (
    SELECT p.*, date_trunc('month', run_pay_date)::date AS report_month, fecha_ini, fecha_fin,
        t.num_cuenta, num_cheque::varchar AS cheque_text
    FROM people p JOIN live r USING (ctrl_idx) LEFT JOIN calendar q USING (anio, quincena)
    LEFT JOIN transfers t ON t.id_empleado = p.id_empleado AND t.anio = r.anio
        AND t.batch_period = r.quincena AND q.anio || q.mes = strftime(run_pay_date, '%Y%m')
    LEFT JOIN t_cheques c ON c.ctrl_idx = p.ctrl_idx AND c.id_empleado = p.id_empleado
        AND num_cheque IS NOT NULL
    WHERE run_pay_date IS NOT NULL
)"""

_IS_LINKED = f"""e.ctrl_idx <> 0 AND e.ctrl_idx = l.ctrl_idx
    AND {sql.trim("e.nombre_nomina")} = l.nombre_nomina"""

MONTHLY_PAYMENTS = f"""
WITH {_REPORT_LINES_CTES}
SELECT report_month, id_empleado, apellido_1, apellido_2, nombre, nombre_nomina, (
        SELECT string_agg({sql.trim("concepto")}, ', '
            ORDER BY fecha_val, movto, {sql.trim("concepto")})
        FROM edocta e
        WHERE {_IS_LINKED} AND fecha_val BETWEEN report_month AND last_day(report_month) + 5
    ) AS n_conceptos,
    CASE WHEN num_cuenta IS NOT NULL AND cheque_text IS NOT NULL THEN cheque_text
        WHEN num_cuenta IS NOT NULL THEN 'TRF' WHEN cheque_text IS NOT NULL THEN 'CHE'
        ELSE 'SIN REF' END AS bcheque,
    coalesce(num_cuenta, cheque_text) AS refer_pago, fecha_ini, fecha_fin, liquido, fec_pago
FROM lines l"""

PAYMENTS_BY_DEPOSIT = f"""
WITH {_REPORT_LINES_CTES}
SELECT report_month, id_empleado, apellido_1, apellido_2, nombre, l.nombre_nomina, concepto,
    CASE WHEN num_cuenta IS NOT NULL AND cheque_text IS NOT NULL THEN cheque_text
        WHEN num_cuenta IS NOT NULL OR cheque_text IS NOT NULL THEN 'REFER OK'
        ELSE 'SIN REFER' END AS bcheque,
    coalesce(num_cuenta, cheque_text) AS refer_pago, fecha_ini, fecha_fin, liquido, fec_pago
FROM lines l LEFT JOIN edocta e ON {_IS_LINKED} AND last_day(fecha_val) = last_day(report_month)
WHERE on_staff"""

CONTRACTOR_LISTING = f"""
WITH {sql.RUNS}
SELECT anio::varchar AS anio, quincena, unidad_administrativa, nombre_empleado, nombre_puesto,
    fecha_pago, concepto_1_id, desc_concepto1, {sql.format_amount("valor_concepto_1")} AS percepciones,
    concepto_2_id, desc_concepto2, {sql.format_amount("valor_concepto_2")} AS deducciones,
    {sql.format_amount("liquido")} AS liquido
FROM honorarios JOIN live USING (ctrl_idx) WHERE run_type = 'Honorarios'"""

CHEQUES_CASHED = f"""
WITH {sql.CALENDAR}
SELECT anio, month(fecha_val)::int AS mes, (grouping(codigo) + grouping(quincena))::int AS level,
    codigo, quincena, {sql.format_amount("sum(cargo)")} AS cargo, {sql.format_amount("sum(abono)")} AS abono,
    {sql.format_amount("(sum(cargo) - sum(abono))")} AS neto
FROM edocta JOIN calendar ON anio = year(fecha_val) AND fecha_val BETWEEN fecha_ini AND fecha_fin
WHERE cheque <> 0 GROUP BY anio, month(fecha_val), ROLLUP (codigo, quincena)"""

NOT_TRANSFERRED = f"""
WITH {sql.PAYROLL_STAR}, {sql.TRANSFERS}
SELECT anio, quincena, grouping(nomina)::int AS level, nomina, count(*) AS payees,
    {sql.format_amount("sum(liquido)")} AS liquido, {sql.format_amount("0")} AS monto,
    {sql.format_amount("sum(liquido)")} AS diferencia
FROM star ANTI JOIN transfers USING (id_empleado, anio, quincena)
GROUP BY anio, quincena, ROLLUP (nomina)"""

TRANSFER_VARIANCE = f"""
WITH {sql.PAYROLL_STAR}, {sql.TRANSFERS}
SELECT anio, quincena, grouping(nomina)::int AS level, nomina, count(*) AS payees,
    {sql.format_amount("sum(liquido)")} AS liquido, {sql.format_amount("sum(monto)")} AS monto,
    {sql.format_amount("(sum(liquido) - sum(monto))")} AS diferencia
FROM star JOIN transfers USING (id_empleado, anio, quincena)
GROUP BY anio, quincena, ROLLUP (nomina)"""

BUDGET_CONCEPTS = f"""
WITH {sql.RUNS}, {sql.PAY_LINES}
SELECT anio, quincena, side, level, id_programa, id_concepto, nombre_concepto, entries, employees,
    amount
FROM (
    SELECT anio, quincena, side, (grouping(id_programa) + grouping(id_concepto))::int AS level,
        id_programa, id_concepto, count(*) AS entries, count(DISTINCT id_empleado) AS employees,
        {sql.total("valor")} AS amount
    FROM sides JOIN live USING (ctrl_idx) WHERE valor IS NOT NULL
    GROUP BY anio, quincena, side, ROLLUP (id_programa, id_concepto)
) LEFT JOIN cat_conceptos USING (id_concepto)"""


def _payslip_lines_sql(side: str) -> str:
    return f"""coalesce((
        SELECT list({{no_linea: no_linea, id_concepto: id_concepto,
            nombre_concepto: c.nombre_concepto, valor: valor}} ORDER BY no_linea, fila)
        FROM sides s LEFT JOIN cat_conceptos c USING (id_concepto)
        WHERE s.ctrl_idx = t.ctrl_idx AND s.id_empleado = t.id_empleado AND side = '{side}'
            AND (id_concepto IS NOT NULL OR valor IS NOT NULL)
    ), [])"""


PAYSLIPS = f"""
WITH {sql.RUNS}, {sql.PAY_LINES}
SELECT ctrl_idx, id_empleado,
    concat_ws(' ', {sql.cell("apellido_1")}, {sql.cell("apellido_2")}, {sql.cell("nombre")})
        AS full_name,
    fec_pago, liquido, {_payslip_lines_sql("earning")} AS earnings,
    {_payslip_lines_sql("deduction")} AS deductions
FROM empleados_totales t JOIN live USING (ctrl_idx) LEFT JOIN empleados USING (id_empleado)"""

YEAR_TO_DATE = f"""
WITH {sql.RUNS}, {sql.PAYEES},
paid AS (SELECT * FROM payees JOIN live USING (ctrl_idx) WHERE id_empleado IS NOT NULL)
SELECT id_empleado, anio, p.quincena, {sql.total("liquido", "e.quincena = p.quincena")} AS liquido,
    {sql.total("percepciones")} AS ytd_percepciones, {sql.total("deducciones")} AS ytd_deducciones,
    {sql.total("liquido")} AS ytd_liquido,
    count(DISTINCT source) FILTER (e.quincena = p.quincena) = 2 AS both_sources
FROM (SELECT DISTINCT id_empleado, anio, quincena FROM paid) p JOIN paid e USING (id_empleado, anio)
WHERE e.quincena <= p.quincena GROUP BY id_empleado, anio, p.quincena"""


def _prorated_cents_sql(days_expr: str) -> str:
    return f"sign(cents) * ((2 * abs(cents) * {days_expr} + n) // (2 * n))"


PRORATED_EARNINGS = f"""
WITH {sql.RUNS}, {sql.CALENDAR},
spans AS (
    SELECT (anio, quincena) AS paid_in, id_concepto, (valor::decimal(38,2) * 100)::hugeint AS cents,
        {sql.dmy("fec_inicio_p")} AS low, {sql.dmy("fec_fin_p")} AS high, high - low + 1 AS n
    FROM detalle JOIN live USING (ctrl_idx) WHERE valor IS NOT NULL AND low <= high
),
shares AS (
    SELECT *, ({_prorated_cents_sql("(least(high, fecha_fin) - low + 1)")}
        - {_prorated_cents_sql("greatest(fecha_ini - low, 0)")})::decimal(28,0) * 0.01 AS share
    FROM spans JOIN calendar ON greatest(low, fecha_ini) <= least(high, fecha_fin)
)
SELECT anio, quincena, id_concepto, count(*) AS lines, {sql.total("share")} AS earned,
    {sql.total("share", "paid_in > (anio, quincena)")} AS paid_later
FROM shares GROUP BY anio, quincena, id_concepto"""

LOAN_SPELLS = f"""
WITH {sql.RUNS}, {sql.CALENDAR},
repaid AS (
    SELECT id_empleado, id_tipo_prestamo, id_subtipo_prestamo, n, fecha_ini, fecha_fin, valor1,
        n - dense_rank() OVER (
            PARTITION BY id_empleado, id_tipo_prestamo, id_subtipo_prestamo ORDER BY n) AS island
    FROM detalle JOIN live USING (ctrl_idx) JOIN (
        SELECT *, row_number() OVER (ORDER BY anio, quincena) AS n FROM calendar
    ) USING (anio, quincena)
    WHERE id_empleado IS NOT NULL AND id_tipo_prestamo IS NOT NULL AND valor1 > 0
)
SELECT id_empleado, id_tipo_prestamo, id_subtipo_prestamo, (row_number() OVER loan)::int AS spell,
    arg_min(fecha_ini, n) AS first_day, arg_max(fecha_fin, n) AS last_day,
    count(DISTINCT n)::int AS periods, {sql.total("valor1")} AS repaid,
    (min(n) - lag(max(n)) OVER loan - 1)::int AS missed_before
FROM repaid GROUP BY id_empleado, id_tipo_prestamo, id_subtipo_prestamo, island
WINDOW loan AS (PARTITION BY id_empleado, id_tipo_prestamo, id_subtipo_prestamo ORDER BY island)"""

CHANGE_BRIDGE = f"""
WITH {sql.RUNS},
regular AS (
    SELECT *, dense_rank() OVER (ORDER BY anio, quincena) AS n
    FROM live WHERE run_type = 'Compuesta'
),
pay AS (
    SELECT id_empleado, n, {sql.total("liquido")} AS amount
    FROM empleados_totales JOIN regular USING (ctrl_idx) GROUP BY id_empleado, n
),
compared AS (
    SELECT id_empleado, n, earlier, amount AS later
    FROM pay FULL JOIN (SELECT id_empleado, n + 1 AS n, amount AS earlier FROM pay)
        USING (id_empleado, n)
)
SELECT anio, quincena, {sql.trim("nombre_nomina")} AS nomina,
    {sql.total("earlier")} AS previous_total, {sql.total("later", "earlier IS NULL")} AS joined,
    {sql.total("earlier", "later IS NULL")} AS departed,
    {sql.total("later - earlier", "later > earlier")} AS rises,
    {sql.total("earlier - later", "later < earlier")} AS cuts, {sql.total("later")} AS current_total
FROM compared JOIN (SELECT DISTINCT anio, quincena, n FROM regular WHERE n > 1) USING (n)
LEFT JOIN empleados USING (id_empleado) LEFT JOIN cat_universo USING (id_universo)
GROUP BY 1, 2, 3"""
