"""Plain SQL equivalents of the audit jobs. See `shared_sql`."""

from paytally.plans import shared_sql as sql

REGISTRY_FAULTS = f"""
WITH {sql.RUNS}, {sql.CALENDAR}, {sql.PAYEES},
dated AS (
    SELECT *, if(state = 'live', run_pay_date, {sql.pay_date("requested")}) AS paid
    FROM runs LEFT JOIN (
        SELECT ctrl_idx, first(fec_pago ORDER BY id_empleado, fila) AS requested
        FROM detalle WHERE id_empleado IS NOT NULL GROUP BY ALL
    ) USING (ctrl_idx) WHERE state <> 'cancelled'
)
SELECT ctrl_idx, 724 AS codigoerror, NULL::bigint AS other_ctrl_idx
FROM dated ANTI JOIN calendar USING (anio, quincena)
UNION ALL
SELECT r.ctrl_idx, 716, min(o.ctrl_idx) FROM dated r JOIN dated o USING (anio, quincena, run_type)
WHERE o.ctrl_idx < r.ctrl_idx GROUP BY r.ctrl_idx
UNION ALL
SELECT r.ctrl_idx, 721, min(o.ctrl_idx) FROM dated r JOIN live o ON o.run_pay_date = r.paid
WHERE o.ctrl_idx <> r.ctrl_idx AND r.run_type <> 'Honorarios' GROUP BY r.ctrl_idx
UNION ALL
SELECT ctrl_idx, 707, NULL FROM live ANTI JOIN payees USING (ctrl_idx)"""

STATUS_BOARD = f"""
WITH {sql.RUNS}, {sql.PAYEES}, {sql.VALID_CHEQUES}
SELECT ctrl_idx, anio, quincena, run_type AS nombre_nomina, state,
    (SELECT count(*) FROM payees WHERE ctrl_idx = r.ctrl_idx) AS payee_rows,
    (SELECT {sql.total("liquido")} FROM payees WHERE ctrl_idx = r.ctrl_idx) AS liquido,
    (SELECT count(*) FROM detalle WHERE ctrl_idx = r.ctrl_idx) AS detail_rows,
    (SELECT count(*) FROM valid_cheques WHERE ctrl_idx = r.ctrl_idx) AS cheques,
    if(ctrl_idx IN (SELECT ctrl_idx FROM empleados_totales),
        (SELECT first(fec_pago ORDER BY id_empleado, key_quincena)
            FROM empleados_totales WHERE ctrl_idx = r.ctrl_idx),
        (SELECT first(fecha_pago ORDER BY {sql.trim("identificador")}, fecha_pago)
            FROM honorarios WHERE ctrl_idx = r.ctrl_idx)) AS pay_date
FROM runs r"""

TOTALS_MISMATCHES = f"""
WITH {sql.RUNS},
lines AS (
    SELECT ctrl_idx, id_empleado, {sql.total("valor")} AS detail_earnings,
        {sql.total("valor1")} AS detail_deductions
    FROM detalle WHERE id_empleado IS NOT NULL GROUP BY ctrl_idx, id_empleado
)
SELECT ctrl_idx, id_empleado,
    CASE WHEN key_quincena IS NULL THEN 'no_totals' WHEN detail_earnings IS NULL THEN 'no_detail'
        WHEN percepciones IS NULL OR deducciones IS NULL OR liquido IS NULL THEN 'null_amount'
        WHEN percepciones <> detail_earnings THEN 'earnings'
        WHEN deducciones <> detail_deductions THEN 'deductions'
        WHEN liquido <> percepciones::decimal(28,2) - deducciones THEN 'net' END AS finding,
    percepciones, deducciones, liquido, detail_earnings, detail_deductions
FROM empleados_totales FULL JOIN lines USING (ctrl_idx, id_empleado)
WHERE finding IS NOT NULL AND ctrl_idx IN (SELECT ctrl_idx FROM live)"""


def _median_sql(column: str) -> str:
    sorted_values = f"list({column}::decimal(28,2) ORDER BY {column})"
    return f"round(({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]) * 0.5, 2)"


PAY_OUTLIERS = f"""
WITH {sql.RUNS},
pay AS (
    SELECT ctrl_idx, id_empleado, liquido FROM empleados_totales JOIN live USING (ctrl_idx)
    WHERE run_type = 'Compuesta' AND liquido IS NOT NULL
),
centred AS (
    SELECT *, abs(liquido::decimal(28,2) - median) AS gap FROM pay JOIN (
        SELECT id_empleado, {_median_sql("liquido")}::decimal(18,2) AS median
        FROM pay GROUP BY id_empleado HAVING count(*) >= 6
    ) USING (id_empleado)
)
SELECT ctrl_idx, id_empleado, liquido, median, mad FROM centred JOIN (
    SELECT id_empleado, {_median_sql("gap")}::decimal(28,2) AS mad FROM centred GROUP BY id_empleado
) USING (id_empleado)
WHERE gap > 6 * mad AND 2 * gap > abs(median)"""

_IN_PERIOD = "r.anio = q.anio AND r.quincena = q.quincena"


def _sum_by_run_period_sql(amount_col: str, table: str) -> str:
    from_clause = f"{table} JOIN live r USING (ctrl_idx)"
    return f"(SELECT {sql.total(amount_col)} FROM {from_clause} WHERE {_IN_PERIOD})"


def _sum_by_date_range_sql(amount_col: str, table: str, date_col: str) -> str:
    return f"(SELECT {sql.total(amount_col)} FROM {table} WHERE {date_col} BETWEEN fecha_ini AND fecha_fin)"


PERIOD_CLOSE = f"""
WITH {sql.RUNS}, {sql.CALENDAR}, {sql.TRANSFERS}, {sql.VALID_CHEQUES},
sums AS (
    SELECT anio, quincena, {_sum_by_run_period_sql("liquido", "empleados_totales")} AS owed_employees,
        {_sum_by_run_period_sql("liquido", "honorarios")} AS owed_contractors,
        (SELECT {sql.total("monto")} FROM transfers r WHERE {_IN_PERIOD}) AS transferred,
        ({_sum_by_run_period_sql("monto", "valid_cheques")}
            + {_sum_by_date_range_sql("monto", "(FROM valid_cheques WHERE ctrl_idx IS NULL)", "fec_cheque")}
        )::decimal(28,2) AS by_cheque,
        {_sum_by_run_period_sql("abono", "(FROM edocta WHERE ctrl_idx <> 0)")} AS linked_deposits,
        {_sum_by_date_range_sql("cargo", "edocta", "fecha_val")} AS bank_debits,
        {_sum_by_date_range_sql("abono", "edocta", "fecha_val")} AS bank_credits
    FROM calendar q
)
SELECT anio, quincena, owed_employees, owed_contractors, transferred, by_cheque,
    (owed_employees + owed_contractors - transferred - by_cheque)::decimal(28,2) AS unpaid,
    linked_deposits, bank_debits, bank_credits
FROM sums"""

_PAYMENT_CTES = f"""{sql.RUNS}, {sql.PAYEES}, {sql.TRANSFERS}, {sql.VALID_CHEQUES},
money AS (
    SELECT anio, quincena, id_empleado, 'owed' AS kind, liquido AS monto
    FROM payees JOIN live USING (ctrl_idx)
    UNION ALL SELECT anio, quincena, id_empleado, 'transfer', monto FROM transfers
    UNION ALL SELECT anio, quincena, id_empleado, 'cheque', monto
    FROM valid_cheques JOIN live USING (ctrl_idx)
)"""

SETTLEMENT = f"""
WITH {_PAYMENT_CTES}
SELECT anio, quincena, id_empleado, {sql.total("monto", "kind = 'owed'")} AS owed,
    {sql.total("monto", "kind = 'transfer'")} AS transferred,
    {sql.total("monto", "kind = 'cheque'")} AS by_cheque,
    (transferred + by_cheque - owed)::decimal(28,2) AS difference,
    CASE WHEN difference = 0 THEN 'settled' WHEN NOT bool_or(kind = 'owed') THEN 'not_owed'
        WHEN transferred = 0 AND by_cheque = 0 AND owed > 0 THEN 'unpaid'
        WHEN difference < 0 THEN 'underpaid'
        WHEN transferred > 0 AND by_cheque > 0 THEN 'paid_twice' ELSE 'overpaid' END AS status
FROM money WHERE id_empleado <> 0 GROUP BY anio, quincena, id_empleado"""

PAYMENTS_TO_LEAVERS = f"""
WITH {_PAYMENT_CTES}, {sql.CALENDAR}
SELECT id_empleado, fecha_baja, count(*) FILTER (kind = 'transfer') AS transfers,
    count(*) FILTER (kind = 'cheque') AS cheques, {sql.total("monto")} AS amount,
    min(fecha_ini) AS first_period_start, max(fecha_ini) AS last_period_start
FROM money JOIN calendar USING (anio, quincena) JOIN empleados USING (id_empleado)
WHERE kind <> 'owed' AND NOT activo AND fecha_ini > fecha_baja GROUP BY id_empleado, fecha_baja"""

ACCOUNT_CHANGES = f"""
WITH {sql.TRANSFERS}
SELECT id, id_empleado, t.num_cuenta, lag(t.num_cuenta) OVER payee AS previous_cuenta,
    coalesce(lead(t.num_cuenta) OVER payee = previous_cuenta, false) AS reverted,
    coalesce({sql.trim("e.num_cuenta")} = t.num_cuenta, false) AS matches_master, (
        SELECT count(DISTINCT o.id_empleado) FROM transfers o
        WHERE o.num_cuenta = t.num_cuenta AND o.id_empleado NOT IN (0, t.id_empleado)
    ) AS other_payees
FROM transfers t LEFT JOIN empleados e USING (id_empleado) WHERE id_empleado <> 0
WINDOW payee AS (PARTITION BY id_empleado ORDER BY id) QUALIFY t.num_cuenta <> previous_cuenta"""


def _normalize_name_sql(name_expr: str) -> str:
    return f"nullif(trim(regexp_replace(upper(strip_accents({name_expr})), '[^A-Z]+', ' ', 'g')), '')"


NAME_MATCHES = f"""
WITH strangers AS MATERIALIZED (
    SELECT id, {_normalize_name_sql("emp_nombre")} AS sought
    FROM dispersion ANTI JOIN empleados USING (id_empleado)
    ANTI JOIN honorarios ON id_empleado = {sql.parse_integer("identificador")}
),
staff AS MATERIALIZED (
    SELECT id_empleado, {_normalize_name_sql("concat_ws(' ', apellido_1, apellido_2, nombre)")} AS known
    FROM empleados
)
SELECT id, min(id_empleado) AS id_empleado, distance, count(*) AS candidates
FROM (SELECT *, levenshtein(sought, known)::int AS distance FROM strangers, staff)
WHERE distance <= 2 GROUP BY id, distance
QUALIFY distance = min(distance) OVER (PARTITION BY id)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE keys AS (
    SELECT DISTINCT id_empleado, kind, {sql.trim("raw")} AS key FROM (
        SELECT id_empleado, 'curp' AS kind, curp AS raw FROM empleados
        UNION ALL SELECT id_empleado, 'insurance', numero_ss FROM empleados
        UNION ALL SELECT id_empleado, 'account', num_cuenta FROM empleados
        UNION ALL SELECT id_empleado, 'account', num_cuenta FROM dispersion
    ) SEMI JOIN empleados USING (id_empleado) WHERE NOT regexp_full_match(key, '0*')
),
links AS (
    SELECT DISTINCT a.id_empleado AS one, b.id_empleado AS other
    FROM keys a JOIN keys b USING (kind, key)
),
reach(one, other) AS (
    FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other
)
SELECT one AS id_empleado, min(other) AS group_id, count(*) AS group_size,
    count(*) FILTER (activo) AS active_members
FROM reach JOIN empleados e ON e.id_empleado = other GROUP BY one HAVING group_size > 1"""

_MOVEMENT_CTES = f"""{sql.DAILY}, {sql.MONTHLY},
movements AS (
    SELECT ruta, hoja, fila, movto, fecha_op, importe::decimal(28,2) AS importe, saldo FROM daily
    UNION ALL SELECT ruta, hoja, fila, movto, fecha_op, importe::decimal(28,2), saldo FROM monthly
)"""

BALANCE_BREAKS = f"""
WITH {_MOVEMENT_CTES}
SELECT ruta, hoja, fila, lag(fila) OVER sheet AS previous_fila,
    (lag(saldo) OVER sheet + importe)::decimal(28,2) AS expected, saldo,
    (saldo - expected)::decimal(28,2) AS difference
FROM movements WINDOW sheet AS (PARTITION BY ruta, hoja ORDER BY fila) QUALIFY difference <> 0"""

FORMAT_DIFFERENCES = f"""
WITH {_MOVEMENT_CTES},
amounts AS (
    SELECT movto, fecha_op, hoja, min(importe) AS amount
    FROM movements WHERE movto <> 0 GROUP BY ALL
)
SELECT movto, fecha_op,
    CASE WHEN l.hoja IS NULL THEN 'only_short' WHEN s.hoja IS NULL THEN 'only_long'
        WHEN s.amount IS DISTINCT FROM l.amount THEN 'amount' END AS finding,
    s.amount AS short_amount, l.amount AS long_amount
FROM (FROM amounts WHERE hoja = 'MOVIMIENTOS') s
FULL JOIN (FROM amounts WHERE hoja = 'TEXTO') l USING (movto, fecha_op)
WHERE finding IS NOT NULL"""

STATEMENT_COVERAGE = f"""
WITH {sql.DAILY}
SELECT *, (first_day - 1 - max(last_day) OVER (
    PARTITION BY account ORDER BY first_day, ruta ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
))::int AS gap_days
FROM (
    SELECT account, ruta, count(*) AS movements, min(fecha_op) AS first_day,
        max(fecha_op) AS last_day
    FROM daily WHERE account IS NOT NULL GROUP BY ALL
)"""

DAILY_BALANCES = f"""
WITH {sql.DAILY}, {sql.MONTHLY},
banners AS (
    SELECT ruta, min(fila) AS line_no, first(celdas[1] ORDER BY fila) AS line
    FROM hojas WHERE hoja = 'TEXTO' AND contains(celdas[1], 'CUENTA:') GROUP BY ruta
),
moved AS (
    SELECT account, fecha_op, ruta, hoja, fila, saldo, coalesce(importe, 0) AS amount FROM daily
    UNION ALL
    SELECT {sql.cell("substr(line, strpos(line, 'CUENTA:') + 7)")},
        fecha_op, ruta, hoja, fila, saldo,
        coalesce(abono, 0)::decimal(28,2) - coalesce(cargo, 0)
    FROM monthly JOIN banners USING (ruta) QUALIFY line_no < min(fila) OVER (PARTITION BY ruta)
),
carried AS (
    SELECT *, saldo + sum(amount) OVER (
        PARTITION BY account, fecha_op, ruta, hoja ORDER BY fila DESC) - amount AS at_close
    FROM moved WHERE account IS NOT NULL
),
days AS (
    SELECT account, fecha_op, ruta, count(*) AS movements,
        {sql.total("amount", "amount > 0")} AS credits,
        {sql.total("-amount", "amount < 0")} AS debits,
        (last(at_close ORDER BY fila) FILTER (saldo IS NOT NULL))::decimal(28,2) AS closing
    FROM carried GROUP BY account, fecha_op, ruta, hoja
    QUALIFY row_number() OVER (
        PARTITION BY account, fecha_op ORDER BY count(*) DESC, ruta, hoja) = 1
)
SELECT account, fecha_op, ruta, movements,
    lag(closing) OVER (PARTITION BY account ORDER BY fecha_op) AS opening, credits, debits, closing,
    (closing - opening - credits + debits)::decimal(28,2) AS unexplained
FROM days"""
