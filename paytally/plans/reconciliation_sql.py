"""Reference SQL for the output of the reconciliation jobs. See `shared_sql`."""

from paytally.plans import shared_sql as sql

PAYROLL_TOTALS = f"WITH {sql.PAYROLL_TOTALS} SELECT * EXCLUDE (priority) FROM totals"

DEPOSIT_LINKS = f"""
WITH {sql.PAYROLL_TOTALS},
unlinked AS (SELECT *, row_number() OVER () AS copy FROM edocta WHERE ctrl_idx = 0)
SELECT movto, fecha_val, abono, coalesce(t.ctrl_idx, 0) AS ctrl_idx, nomina AS nombre_nomina
FROM unlinked m LEFT JOIN totals t ON {sql.DEPOSIT_MATCH_CONDITION}
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY priority) = 1"""

FUNDING_STATUS = f"""
WITH {sql.PAYROLL_TOTALS}
SELECT source, ctrl_idx, fec_pago, nomina, liquido, count(abono) AS deposits,
    min(fecha_val) AS first_deposit,
    CASE count(abono) WHEN 0 THEN 'unfunded' WHEN 1 THEN 'funded' ELSE 'repeated' END AS status
FROM totals t
LEFT JOIN (SELECT DISTINCT movto, fecha_val, abono, cheque FROM edocta) m ON {sql.DEPOSIT_MATCH_CONDITION}
GROUP BY source, ctrl_idx, fec_pago, nomina, liquido"""

AMBIGUOUS_DEPOSITS = f"""
WITH {sql.PAYROLL_TOTALS}
SELECT movto, fecha_val, abono, count(DISTINCT priority) AS candidates,
    first(t.ctrl_idx ORDER BY priority) AS ctrl_idx, first(nomina ORDER BY priority) AS nomina,
    first(t.ctrl_idx ORDER BY abs(fecha_val - fec_pago), priority) AS nearest_ctrl_idx,
    first(nomina ORDER BY abs(fecha_val - fec_pago), priority) AS nearest_nomina
FROM edocta m JOIN totals t ON {sql.DEPOSIT_MATCH_CONDITION}
WHERE m.ctrl_idx = 0 GROUP BY ALL HAVING candidates > 1"""

SPLIT_DEPOSITS = f"""
WITH {sql.PAYROLL_TOTALS},
split AS (
    SELECT concepto, count(*) AS instalments, sum(abono)::decimal(28,2) AS abono,
        min(fecha_val) AS first_date, max(fecha_val) AS last_date
    FROM (
        SELECT DISTINCT movto, fecha_val, abono, {sql.cell("concepto")} AS concepto FROM edocta
        WHERE ctrl_idx = 0 AND cheque = 0 AND abono > 0 AND fecha_val IS NOT NULL
    ) WHERE concepto IS NOT NULL GROUP BY concepto HAVING instalments > 1
)
SELECT split.*, ctrl_idx, nomina
FROM split JOIN totals
    ON abono = liquido AND first_date >= fec_pago - 15 AND last_date <= fec_pago + 5
QUALIFY row_number() OVER (PARTITION BY concepto ORDER BY priority) = 1"""

NEAR_MISSES = f"""
WITH {sql.PAYROLL_TOTALS},
unfunded AS (SELECT * FROM totals t ANTI JOIN edocta m ON {sql.DEPOSIT_MATCH_CONDITION}),
spare AS (
    SELECT movto, fecha_val, abono FROM edocta m ANTI JOIN totals t ON {sql.DEPOSIT_MATCH_CONDITION}
    WHERE ctrl_idx = 0 AND cheque = 0 AND abono > 0
)
SELECT source, ctrl_idx, fec_pago, nomina, liquido, movto, fecha_val,
    (abono - liquido)::decimal(18,2) AS amount_gap, (fecha_val - fec_pago)::int AS day_gap
FROM unfunded JOIN spare ON abs(abono - liquido) <= 1 AND abs(fecha_val - fec_pago) <= 30
QUALIFY row_number() OVER (
    PARTITION BY priority ORDER BY abs(amount_gap), abs(day_gap), fecha_val, abono, movto
) = 1"""

SUSPECT_LINKS = f"""
WITH {sql.PAYROLL_TOTALS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY ctrl_idx, nombre_nomina, abono) AS deposits FROM (
        SELECT DISTINCT movto, fecha_val, abono, ctrl_idx,
            {sql.trim("nombre_nomina")} AS nombre_nomina
        FROM (FROM edocta UNION ALL BY NAME FROM edocta_anexo) WHERE ctrl_idx <> 0
    )
)
SELECT movto, fecha_val, abono, m.ctrl_idx, nombre_nomina,
    CASE WHEN count(priority) = 0 THEN 'no_payroll'
        WHEN count(*) FILTER (liquido = abono) = 0 THEN 'amount'
        WHEN count(*) FILTER (liquido = abono) < deposits THEN 'repeated' END AS finding
FROM links m LEFT JOIN totals t
    ON t.ctrl_idx = m.ctrl_idx AND nomina IS NOT DISTINCT FROM nombre_nomina
GROUP BY movto, fecha_val, abono, m.ctrl_idx, nombre_nomina, deposits HAVING finding IS NOT NULL"""
