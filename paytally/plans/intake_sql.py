"""Plain SQL equivalents of the intake checks' results. See `shared_sql`."""

from paytally.plans import shared_sql as sql
from paytally.tables import EMPLOYEE_FIELDS, LINE_DATES, PAY_AMOUNTS

PERIOD_FILES = f"""
WITH {sql.RUNS},
wanted AS (
    SELECT ctrl_idx,
        'nomina ' || run_type || '/Respaldos/' || anio || '/' || quincena || '_' AS stem
    FROM pending
),
found AS (
    SELECT DISTINCT wanted.ctrl_idx, ruta, ruta[length(stem) + 1:-6] AS file_name
    FROM wanted JOIN hojas ON starts_with(ruta, stem) AND ends_with(ruta, '.xlsx')
    WHERE file_name <> '' AND NOT contains(file_name, '/')
)
SELECT ctrl_idx, ruta, file_name, CASE WHEN ruta IS NULL THEN 701 ELSE 0 END AS codigoerror
FROM pending LEFT JOIN found USING (ctrl_idx)"""

LAYOUT_VIOLATIONS = f"""
WITH {sql.ROSTER_CELLS}, {sql.DAILY},
widths AS (SELECT ruta, hoja, max(len(celdas)) AS width FROM hojas GROUP BY ALL),
id_rows AS (
    SELECT ruta, count(*) FILTER (hoja = 'POSTNOMINA') AS fees,
        count(*) FILTER (hoja = 'ANEXO I') AS sums
    FROM hojas WHERE fila >= 11 AND {sql.cell("celdas[3]")} IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT ruta, hoja, 'missing_column' AS check_name, 702 AS codigoerror, name AS detail
FROM roster_cells, unnest({["id_empleado", *EMPLOYEE_FIELDS]}) AS required(name)
WHERE list_position(names, name) IS NULL
UNION ALL
SELECT ruta, hoja, 'width',
    CASE hoja WHEN 'DISPERSION' THEN 718 WHEN 'MOVIMIENTOS' THEN 725 ELSE 0 END, width::varchar
FROM widths
WHERE CASE hoja WHEN 'DISPERSION' THEN width NOT IN (5, 6) WHEN 'MOVIMIENTOS' THEN width <> 7
    WHEN 'POSTNOMINA' THEN width <> 20 WHEN 'ANEXO I' THEN width <> 17
    WHEN 'CHEQUES' THEN width <> 8 END
UNION ALL
SELECT ruta, hoja, 'header', 726, NULL FROM daily_files WHERE fault = 726
UNION ALL
SELECT ruta, 'POSTNOMINA', 'row_count', 714, fees || '/' || sums FROM id_rows WHERE fees <> sums"""

# Requires the CTE from `shared_sql.roster`.
ID_VIOLATIONS = """
id_faults AS (
    SELECT ctrl_idx, id_empleado, codigoerror, occurrences, ruta, fila
    FROM (
        SELECT ctrl_idx, run_type, id_empleado, count(*) AS occurrences,
            first(ruta ORDER BY ruta, fila) AS ruta, first(fila ORDER BY ruta, fila) AS fila
        FROM roster WHERE state = 'pending' AND run_type <> 'Honorarios' GROUP BY ALL
    ) LEFT JOIN empleados USING (id_empleado), unnest([703, 704, 705, 706]) AS c(codigoerror)
    WHERE CASE codigoerror
        WHEN 703 THEN run_type = 'Finiquitos' AND activo IS NOT TRUE
        WHEN 704 THEN run_type <> 'Finiquitos' AND NOT activo
        WHEN 705 THEN run_type = 'Extraordinarios' AND activo IS NULL
        ELSE run_type IN ('Compuesta', 'Extraordinarios') AND occurrences > 1 END
)"""

ROSTER_ID_VIOLATIONS = (
    f"WITH {sql.RUNS}, {sql.roster()}, {ID_VIOLATIONS} SELECT * FROM id_faults"
)

EMPTY_COLUMNS = f"""
WITH layouts(hoja, first_row) AS (
    VALUES ('PLANTILLA', 2), ('POSTNOMINA', 11), ('ANEXO I', 11), ('DISPERSION', 1),
        ('MOVIMIENTOS', 2), ('CHEQUES', 2), ('LISTADO', 6)
),
sheets AS (
    SELECT ruta, hoja, max(len(celdas))::int AS width,
        coalesce(list(celdas) FILTER (fila >= first_row), []) AS content
    FROM hojas JOIN layouts USING (hoja) GROUP BY ALL
)
SELECT ruta, hoja, width, len(content) AS data_rows,
    list_filter(range(1, width + 1),
        lambda p: len(list_filter(content, lambda r: {sql.cell("r[p]")} IS NOT NULL)) = 0
    )::int[] AS empty_positions
FROM sheets"""

_ROSTER_COLUMN_TYPES = {"id_empleado": "bigint", **EMPLOYEE_FIELDS, **PAY_AMOUNTS}
_CELL_PARSE_QUERIES = (
    [
        f"""SELECT 'roster' AS source, ruta, fila::bigint AS fila, ctrl_idx, '{name}' AS campo,
        {sql.cell(f"celdas[list_position(names, '{name}')]")} AS raw_value,
        {sql.parse_as_type("raw_value", data_type)} IS NULL AS unreadable
    FROM roster_cells WHERE fila >= 2"""
        for name, data_type in _ROSTER_COLUMN_TYPES.items()
        if data_type != "string"
    ]
    + [
        f"""SELECT 'detail', '', fila, ctrl_idx, '{name}', {sql.cell(name)}, {parser(name)} IS NULL
    FROM detalle"""
        for name, parser in (
            dict.fromkeys(LINE_DATES, sql.dmy) | {"fec_pago": sql.pay_date}
        ).items()
    ]
)

UNREADABLE_CELLS = f"""
WITH {sql.ROSTER_CELLS}
SELECT * EXCLUDE (unreadable) FROM ({" UNION ALL ".join(_CELL_PARSE_QUERIES)})
WHERE unreadable AND raw_value IS NOT NULL"""
