"""Plain SQL equivalents of the cheque jobs' results. See `shared_sql`."""

from paytally.plans import shared_sql as sql

_HAS_NO_BANK = (
    "id_empleado IN (SELECT id_empleado FROM empleados WHERE id_banco IS NULL)"
)
_HAS_NO_TRANSFER = """NOT EXISTS (
    SELECT 1 FROM transfers d
    WHERE d.id_empleado = t.id_empleado AND d.anio = r.anio AND d.quincena = r.quincena
)"""


def _build_issued_cheques_sql(condition: str) -> str:
    return f"""
WITH {sql.RUNS}, {sql.TRANSFERS}, {sql.VALID_CHEQUES},
numbered AS (
    SELECT (SELECT coalesce(max(num_cheque), 0) FROM t_cheques)
        + row_number() OVER (ORDER BY ctrl_idx, id_empleado, key_quincena) AS num_cheque, t.*
    FROM empleados_totales t JOIN live r USING (ctrl_idx) ANTI JOIN valid_cheques USING (ctrl_idx)
    WHERE {condition}
)
SELECT num_cheque, ctrl_idx, id_empleado, num_cheque AS num_poliza, 0::bigint AS id_honorarios,
    liquido AS monto, 'creado' AS estado
FROM numbered"""


CHEQUES_FOR_UNBANKED = _build_issued_cheques_sql(_HAS_NO_BANK)
CHEQUES_FOR_UNTRANSFERRED = _build_issued_cheques_sql(_HAS_NO_TRANSFER)

CHEQUE_REQUESTS = f"""
WITH {sql.RUNS}, {sql.VALID_CHEQUES},
ranges AS (
    SELECT ctrl_idx, count(*) AS needed,
        (9999 + sum(count(*)) OVER (ORDER BY ctrl_idx))::bigint AS last_number
    FROM empleados_totales JOIN live USING (ctrl_idx) WHERE {_HAS_NO_BANK} GROUP BY ctrl_idx
)
SELECT ctrl_idx, needed, last_number - needed + 1 AS first_number, last_number, (
        SELECT count(DISTINCT num_cheque) FROM valid_cheques
        WHERE num_cheque BETWEEN last_number - needed + 1 AND last_number
    ) AS numbers_used,
    EXISTS (SELECT 1 FROM valid_cheques c WHERE c.ctrl_idx = r.ctrl_idx) AS has_cheques
FROM ranges r"""

IMPORTED_CHEQUES = f"""
WITH registered AS (
    SELECT ruta, fila, {sql.parse_iso_date("celdas[2]")} AS fec_cheque,
        coalesce({sql.parse_integer("celdas[3]")}, 0) AS id_empleado,
        {sql.parse_integer("celdas[4]")} AS num_cheque,
        coalesce({sql.parse_integer("celdas[5]")}, 0) AS num_poliza, {sql.money("celdas[7]")} AS monto
    FROM hojas WHERE hoja = 'CHEQUES' AND fila >= 2 AND {sql.number("celdas[1]")} IS NOT NULL
        AND fec_cheque IS NOT NULL
)
SELECT * FROM registered r ANTI JOIN t_cheques USING (fec_cheque, num_cheque)
WHERE NOT EXISTS (
    SELECT 1 FROM registered e
    WHERE e.ruta < r.ruta AND e.fec_cheque = r.fec_cheque AND e.num_cheque = r.num_cheque
)"""

LISTED_PAYEES = f"""
WITH listings AS (
    SELECT ruta, fila, list_transform(celdas, lambda c: {sql.cell("c")}) AS celdas
    FROM hojas WHERE hoja = 'LISTADO'
)
SELECT ruta, r.fila, r.celdas[list_position(h.celdas, 'NOMBRE DEL EMPLEADO')] AS nombre, r.celdas,
    list_transform(h.celdas, lambda c, position: coalesce(nullif(
        trim(regexp_replace(lower(strip_accents(c)), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'column')
        || '_' || position) AS columnas
FROM listings r JOIN listings h USING (ruta)
WHERE h.fila = 5 AND r.fila >= 6 AND nombre NOT ILIKE '%J.U.D.%' AND nombre NOT ILIKE '%JEFE%'"""

_LAST_IS_RETURN = (
    "last(is_return ORDER BY fecha_val NULLS FIRST, movto NULLS FIRST, is_return)"
)

CHEQUE_STATES = f"""
WITH {sql.CHEQUE_EVENTS}
SELECT num_cheque, ctrl_idx, id_empleado, estado AS previous_estado,
    CASE returned WHEN true THEN 'devuelto' WHEN false THEN 'cobrado' ELSE estado END AS estado
FROM t_cheques LEFT JOIN (
    SELECT cheque AS num_cheque, {_LAST_IS_RETURN} AS returned FROM cheque_events GROUP BY ALL
) USING (num_cheque)"""

OUTSTANDING_CHEQUES = f"""
WITH {sql.VALID_CHEQUES}, {sql.CHEQUE_EVENTS}
SELECT month_end,
    CASE WHEN month_end - fec_cheque <= 30 THEN '0-30'
        WHEN month_end - fec_cheque <= 90 THEN '31-90'
        WHEN month_end - fec_cheque <= 180 THEN '91-180' ELSE '181+' END AS age_band,
    count(*) AS cheques, {sql.total("monto")} AS monto
FROM valid_cheques, (SELECT DISTINCT last_day(fecha_fin) AS month_end FROM cat_quincena)
WHERE num_cheque IS NOT NULL AND fec_cheque <= month_end AND (
    SELECT {_LAST_IS_RETURN} FROM cheque_events WHERE cheque = num_cheque AND fecha_val <= month_end
) IS NOT FALSE
GROUP BY 1, 2"""

CLEARING_EXCEPTIONS = f"""
WITH {sql.VALID_CHEQUES}, {sql.CHEQUE_EVENTS},
seen AS (SELECT DISTINCT cheque, movto, fecha_val, codigo, cargo, is_return FROM cheque_events),
cashed AS (
    SELECT cheque, count(*) FILTER (NOT is_return) AS cashings,
        count(*) FILTER (is_return) AS returns, {sql.total("cargo", "NOT is_return")} AS cargo
    FROM seen GROUP BY cheque HAVING cashings > 0
),
written AS (
    SELECT num_cheque AS cheque, list(monto) FILTER (monto IS NOT NULL) AS amounts,
        min(fec_cheque) AS dated
    FROM valid_cheques GROUP BY ALL
),
findings AS (
    SELECT cheque, 'unknown' AS finding FROM cashed ANTI JOIN t_cheques ON num_cheque = cheque
    UNION SELECT num_cheque, 'cancelled' FROM t_cheques ANTI JOIN valid_cheques USING (num_cheque)
    UNION SELECT cheque, 'amount' FROM seen JOIN written USING (cheque)
        WHERE NOT is_return AND NOT list_contains(amounts, cargo)
    UNION SELECT cheque, 'early' FROM seen JOIN written USING (cheque)
        WHERE NOT is_return AND fecha_val < dated
    UNION SELECT cheque, 'twice' FROM cashed WHERE cashings >= returns + 2
)
SELECT cheque AS num_cheque, finding, cashings, returns, cargo
FROM cashed JOIN findings USING (cheque)"""

NUMBER_GAPS = f"""
WITH {sql.VALID_CHEQUES}
SELECT 'gap' AS finding, num_cheque + 1 AS first_number,
    lead(num_cheque) OVER (ORDER BY num_cheque) - 1 AS last_number,
    last_number - num_cheque AS size
FROM t_cheques WHERE num_cheque IS NOT NULL QUALIFY size > 0
UNION ALL
SELECT 'reused', num_cheque, num_cheque, count(*) FROM valid_cheques
WHERE num_cheque IS NOT NULL GROUP BY num_cheque HAVING count(*) > 1"""

IMPORTED_CHEQUE_LINKS = f"""
WITH {sql.RUNS}, {sql.PAYEES},
imported AS (SELECT *, row_number() OVER () AS copy FROM t_cheques WHERE ctrl_idx IS NULL)
SELECT num_cheque, fec_cheque, c.id_empleado, monto, p.ctrl_idx, source, fec_pago
FROM imported c LEFT JOIN (FROM payees SEMI JOIN live USING (ctrl_idx)) p
    ON p.id_empleado = nullif(c.id_empleado, 0) AND liquido = monto
    AND fec_pago BETWEEN fec_cheque - 30 AND fec_cheque
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY fec_pago DESC, source DESC, p.ctrl_idx) = 1"""

REISSUED_CHEQUES = f"""
WITH {sql.RUNS}, {sql.TRANSFERS}, {sql.VALID_CHEQUES}, {sql.CHEQUE_EVENTS},
states AS (
    SELECT *, CASE returned WHEN true THEN 'devuelto' WHEN false THEN 'cobrado'
        ELSE coalesce(estado, '') END AS at_bank
    FROM valid_cheques JOIN live USING (ctrl_idx) LEFT JOIN (
        SELECT cheque AS num_cheque, {_LAST_IS_RETURN} AS returned FROM cheque_events GROUP BY ALL
    ) USING (num_cheque)
    WHERE id_empleado <> 0 AND monto > 0
),
failed AS (
    SELECT ctrl_idx, id_empleado, id_honorarios, monto, anio, quincena,
        if(bool_or(at_bank = 'devuelto'), 'returned', 'stale') AS reason,
        max(num_cheque) AS old_cheque
    FROM states GROUP BY ALL
    HAVING bool_and(at_bank = 'devuelto'
        OR at_bank <> 'cobrado' AND coalesce(current_date - fec_cheque > 180, false))
)
SELECT ctrl_idx, id_empleado, id_honorarios, monto, reason, old_cheque,
    if(paid, NULL, (SELECT coalesce(max(num_cheque), 0) FROM t_cheques) + row_number() OVER (
        PARTITION BY paid ORDER BY ctrl_idx, id_empleado, id_honorarios NULLS LAST, monto
    )) AS num_cheque
FROM failed LEFT JOIN (
    SELECT DISTINCT id_empleado, monto, anio, quincena, true AS paid FROM transfers
) USING (id_empleado, monto, anio, quincena)"""
