"""Plain SQL queries that reproduce the output of the bank load jobs. See `shared_sql`."""

from paytally.plans import shared_sql as sql

_CONTROL_TOTALS_SQL = f"""
    count(*) FILTER (is_employee) AS total_empleados,
    {sql.total("monto", "is_employee")} AS total_monto,
    count(*) FILTER (NOT is_employee) AS total_no_emp,
    {sql.total("monto", "NOT is_employee")} AS monto_no_emp"""
_FINGERPRINT_COLUMNS = "total_empleados, total_monto, total_no_emp, monto_no_emp"
_TRANSFER_PATH_PATTERN = r"'^Dispersion/(\d{4})/(\d\d)_[^/]+\.xlsx$'"

# Requires the CTEs in `shared_sql.RUNS`.
_TRANSFER_FILE_CTES = f"""{sql.TRANSFERS},
transfer_sheets AS (
    SELECT ruta, hoja, max(len(celdas)) AS width,
        try_cast(regexp_extract(ruta, {_TRANSFER_PATH_PATTERN}, 1) AS int) AS anio,
        regexp_extract(ruta, {_TRANSFER_PATH_PATTERN}, 2) AS quincena
    FROM hojas WHERE hoja = 'DISPERSION' GROUP BY ALL
),
sent AS (
    SELECT ruta, fila, anio, quincena, {sql.parse_integer("celdas[1]")} AS id_empleado,
        {sql.cell("celdas[2]")} AS num_cuenta, coalesce({sql.money("celdas[3]")}, 0) AS monto,
        coalesce({sql.cell("celdas[4]")}, 'NO DESC') AS nota_desc,
        {sql.cell("celdas[width]")} AS emp_nombre,
        coalesce({sql.parse_integer("celdas[1]")} IN (SELECT id_empleado FROM empleados WHERE activo),
            false) AS is_employee
    FROM hojas JOIN transfer_sheets USING (ruta, hoja) WHERE num_cuenta IS NOT NULL
),
checked AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM live r JOIN empleados_totales USING (ctrl_idx)
            WHERE r.anio = f.anio AND r.quincena = f.quincena) THEN 726
        WHEN EXISTS (
            SELECT 1 FROM transfers t WHERE t.anio = f.anio AND batch_period = f.quincena) THEN 727
        WHEN width NOT IN (5, 6) THEN 718
        WHEN total_empleados > (SELECT count(*) FROM empleados WHERE activo) THEN 717
        WHEN ({_FINGERPRINT_COLUMNS}) IN (SELECT {_CONTROL_TOTALS_SQL} FROM transfers GROUP BY ctrl_id) THEN 720
        ELSE 0 END AS fault
    FROM (
        SELECT ruta, s.anio, s.quincena, width, {_CONTROL_TOTALS_SQL}
        FROM transfer_sheets s LEFT JOIN sent USING (ruta) GROUP BY ruta, s.anio, s.quincena, width
    ) f
),
transfer_files AS (
    SELECT *, if(fault = 0 AND ruta > min(ruta) OVER (PARTITION BY fault, {_FINGERPRINT_COLUMNS}),
        720, fault) AS codigoerror
    FROM checked
)"""

_NEW_DAILY_CTES = f"""{sql.DAILY},
spans AS (SELECT ruta, min(fecha_val) AS low, max(fecha_val) AS high FROM daily GROUP BY ALL),
new_daily AS (
    SELECT ruta, fila, fecha_op, fecha_val, movto,
        CASE WHEN contains(concepto, 'ABONO LIQUIDACION') THEN '880'
            WHEN NOT contains(concepto, ':') THEN ''
            WHEN contains(concepto, 'Camara') AND importe < 0 THEN '875'
            WHEN contains(concepto, 'Propio') AND importe < 0 THEN '439'
            WHEN contains(concepto, 'Devolucion') AND importe > 0 THEN '874'
            WHEN contains(concepto, 'Propio') AND importe > 0 THEN '438' ELSE '' END AS codigo,
        concepto, if(importe < 0, -importe, 0) AS cargo, if(importe > 0, importe, 0) AS abono,
        saldo, {sql.parse_cheque_number("concepto")} AS cheque
    FROM daily m JOIN spans USING (ruta)
    WHERE NOT EXISTS (
        SELECT 1 FROM edocta e WHERE e.movto = m.movto AND e.fecha_val BETWEEN low AND high
    ) AND NOT EXISTS (
        SELECT 1 FROM daily e
        WHERE e.ruta < m.ruta AND e.movto = m.movto AND e.fecha_val BETWEEN low AND high
    )
)"""

FILE_OUTCOMES = f"""
WITH {sql.RUNS}, {_TRANSFER_FILE_CTES}, {_NEW_DAILY_CTES}
SELECT ruta, 'Dispersion' AS tipo_carga, codigoerror,
    if(codigoerror = 0, total_empleados + total_no_emp, 0) AS rows_loaded
FROM transfer_files
UNION ALL
SELECT ruta, 'EstadosCuenta', if(fault = 0 AND count(fila) = 0, 722, fault), count(fila)
FROM daily_files LEFT JOIN new_daily USING (ruta) GROUP BY ruta, fault"""

# Any unused batch IDs would be valid; these match the ones the load job assigns.
NEW_TRANSFERS = f"""
WITH {sql.RUNS}, {_TRANSFER_FILE_CTES}
SELECT ruta, fila, ctrl_id, sent.* EXCLUDE (ruta, fila)
FROM sent JOIN (
    SELECT ruta, (SELECT coalesce(max(ctrl_id), 0) FROM dispersion)
        + row_number() OVER (ORDER BY ruta) AS ctrl_id
    FROM transfer_files WHERE codigoerror = 0
) USING (ruta)"""

NEW_DAILY_MOVEMENTS = f"WITH {_NEW_DAILY_CTES} SELECT * FROM new_daily"


def _text_after_tag_sql(tag: str) -> str:
    tag_position = f"nullif(strpos(l.concepto, '{tag}'), 0)"
    return f"substr(l.concepto, {tag_position} + {len(tag) + 1})"


NEW_MONTHLY_MOVEMENTS = f"""
WITH {sql.MONTHLY},
tags AS (
    SELECT m.ruta, m.fila, l.fila AS line, {_text_after_tag_sql("CUENTA:")} AS account,
        coalesce(if(m.codigo = '213', {_text_after_tag_sql("CONCEPTO:")}, NULL), {_text_after_tag_sql("NOM BENEF:")}) AS name
    FROM monthly_lines l ASOF JOIN monthly m ON l.ruta = m.ruta AND l.fila > m.fila
    WHERE l.fecha_op IS NULL AND m.codigo IN ('212', '213')
),
beneficiaries AS (
    SELECT ruta, fila, last(account ORDER BY line) FILTER (account IS NOT NULL) AS account,
        last(name ORDER BY line) FILTER (name IS NOT NULL) AS name
    FROM tags GROUP BY ALL
),
months AS (SELECT ruta, last_day(last(fecha_op ORDER BY fila)) AS ends FROM monthly GROUP BY ruta)
SELECT ruta, fila, fecha_op, fecha_val, movto, codigo, concepto, coalesce(cargo, 0) AS cargo,
    coalesce(abono, 0) AS abono, saldo,
    {sql.parse_cheque_number("concepto")} AS cheque, coalesce(account, '') AS cuenta_pago,
    coalesce(name, '') AS nombre_benef
FROM monthly m JOIN months USING (ruta) LEFT JOIN beneficiaries USING (ruta, fila)
WHERE NOT EXISTS (SELECT 1 FROM edocta e WHERE e.movto = m.movto AND last_day(e.fecha_val) = ends)
    AND NOT EXISTS (
        SELECT 1 FROM monthly e
        WHERE e.ruta < m.ruta AND e.movto = m.movto AND last_day(e.fecha_val) = ends
    )"""

INCOMING_DEPOSIT_LINKS = f"""
WITH {sql.PAYROLL_TOTALS}, {_NEW_DAILY_CTES}
SELECT ruta, fila, movto, fecha_val, abono, coalesce(ctrl_idx, 0) AS ctrl_idx,
    nomina AS nombre_nomina
FROM new_daily m LEFT JOIN totals t ON {sql.DEPOSIT_MATCH_CONDITION}
WHERE abono > 0 AND cheque = 0
QUALIFY row_number() OVER (PARTITION BY ruta, fila ORDER BY priority) = 1"""

TRANSFER_MARKS = f"""
WITH {sql.RUNS}, {sql.PAYEES}, {sql.TRANSFERS}
SELECT source, ctrl_idx, id_empleado, liquido, referencia IS NOT NULL AS pago_trf, referencia
FROM (
    SELECT *, (
        SELECT arg_max(num_cuenta, id)
        FROM transfers t JOIN live r ON r.anio = t.anio AND r.quincena = t.batch_period
        WHERE r.ctrl_idx = p.ctrl_idx AND t.id_empleado = p.id_empleado
            AND (is_employee OR source = 'contractor')
    ) AS referencia
    FROM payees p
)"""

CONTROL_TOTALS = f"""
WITH {sql.TRANSFERS}
SELECT *, nullif(min(ctrl_id) OVER (PARTITION BY {_FINGERPRINT_COLUMNS}), ctrl_id) AS repeats_ctrl_id,
    ctrl_id = max(ctrl_id) OVER () AS is_latest
FROM (
    SELECT ctrl_id, {_CONTROL_TOTALS_SQL}, count(DISTINCT nota_desc) AS total_descs
    FROM transfers GROUP BY ctrl_id
)"""
