"""Plain SQL equivalent of the run cancellation job's result. See `shared_sql`."""

from paytally.plans import shared_sql as sql

OFF_CYCLE_AND_CONTRACTOR_CANCELLATION = f"""
WITH {sql.RUNS}, {sql.PAYEES}, {sql.TRANSFERS}, {sql.VALID_CHEQUES}, {sql.CHEQUE_EVENTS},
gone AS (SELECT ctrl_idx FROM live WHERE run_type IN ('Extraordinarios', 'Honorarios')),
last_events AS (
    SELECT cheque AS num_cheque,
        last(is_return ORDER BY fecha_val NULLS FIRST, movto NULLS FIRST, is_return) AS returned
    FROM cheque_events GROUP BY cheque
)
SELECT ctrl_idx, 'cancel_run' AS action, NULL::bigint AS reference, NULL::bigint AS id_empleado,
    {sql.total("liquido")} AS amount
FROM gone LEFT JOIN payees USING (ctrl_idx) GROUP BY ctrl_idx
UNION ALL
SELECT ctrl_idx, 'unlink_deposit', movto, NULL, abono FROM edocta JOIN gone USING (ctrl_idx)
WHERE ctrl_idx <> 0
UNION ALL
SELECT ctrl_idx, if(coalesce(NOT returned, estado = 'cobrado'), 'recover_cheque', 'void_cheque'),
    num_cheque, id_empleado, monto
FROM valid_cheques JOIN gone USING (ctrl_idx) LEFT JOIN last_events USING (num_cheque)
UNION ALL
SELECT min(ctrl_idx), 'recover_transfer', id, id_empleado, monto
FROM payees JOIN live USING (ctrl_idx) JOIN transfers USING (id_empleado, anio, quincena)
WHERE id_empleado <> 0 AND monto = liquido
GROUP BY id, id_empleado, monto HAVING bool_and(ctrl_idx IN (FROM gone))"""
