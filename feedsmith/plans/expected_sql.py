"""What the banking jobs return, stated as plain SQL for DuckDB.

Each constant is one query over the input tables registered as views under
their own names (``bank_feed``, ``credit_risk``, ``feed_json_lines``,
``risk_csv_lines``, ``ventas_producto``). The test suite runs them in DuckDB
and compares the rows with the Spark jobs of the same name, so every rule
(survivor order, inclusive bounds, null handling, rounding) is written down
twice, independently.
"""

FLAT_SELECT = """
  SELECT struct_extract(EMPRESA, 'ID_EMPRESA') AS ID_EMPRESA,
         struct_extract(EMPRESA, 'NOMBRE_EMPRESA') AS NOMBRE_EMPRESA,
         struct_extract(PERSONA, 'ID_PERSONA') AS ID_PERSONA,
         struct_extract(PERSONA, 'NOMBRE_PERSONA') AS NOMBRE_PERSONA,
         struct_extract(PERSONA, 'EDAD') AS EDAD,
         struct_extract(PERSONA, 'SALARIO') AS SALARIO,
         struct_extract(TRANSACCION, 'FECHA') AS FECHA,
         struct_extract(TRANSACCION, 'MONTO') AS MONTO
  FROM bank_feed"""
FLAT = "\nflat AS (" + FLAT_SELECT + ")"

_SCORE = """CAST(round_even(TRY_CAST(CAST((2.0 * RIESGO_CENTRAL_1 + 3.0 * RIESGO_CENTRAL_2 + 2.0 * RIESGO_CENTRAL_3) / 7.0
              AS VARCHAR) AS DECIMAL(38, 17)), 1) AS DOUBLE)"""

_CLEAN_RULES = """,
tx AS (
  SELECT DISTINCT ID_PERSONA, ID_EMPRESA, FECHA, MONTO FROM flat
  WHERE ID_PERSONA IS NOT NULL AND ID_EMPRESA IS NOT NULL AND MONTO BETWEEN 0 AND 100000),
dedup_p AS (
  SELECT ID_PERSONA, NOMBRE_PERSONA, EDAD, SALARIO FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PERSONA
      ORDER BY NOMBRE_PERSONA ASC NULLS LAST, EDAD ASC NULLS LAST, SALARIO ASC NULLS LAST) AS rn
    FROM flat) WHERE rn = 1),
persons AS (
  SELECT * FROM dedup_p
  WHERE ID_PERSONA IS NOT NULL AND SALARIO BETWEEN 0 AND 100000 AND EDAD BETWEEN 1 AND 59),
companies AS (
  SELECT ID_EMPRESA, NOMBRE_EMPRESA FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_EMPRESA ORDER BY NOMBRE_EMPRESA ASC NULLS LAST) AS rn
    FROM flat) WHERE rn = 1 AND ID_EMPRESA IS NOT NULL),
scored AS (
  SELECT CAST(ID_CLIENTE AS BIGINT) AS ID_CLIENTE,
         """ + _SCORE + """ AS RIESGO_PONDERADO
  FROM risk),
jp AS (
  SELECT t.ID_PERSONA, p.NOMBRE_PERSONA, p.EDAD, p.SALARIO, t.ID_EMPRESA, t.FECHA, t.MONTO
  FROM tx t JOIN persons p ON t.ID_PERSONA = p.ID_PERSONA),
jc AS (
  SELECT j.ID_PERSONA, j.NOMBRE_PERSONA, j.EDAD, j.SALARIO, j.ID_EMPRESA, c.NOMBRE_EMPRESA, j.FECHA, j.MONTO
  FROM jp j JOIN companies c ON j.ID_EMPRESA = c.ID_EMPRESA),
wide AS (
  SELECT j.ID_PERSONA, j.NOMBRE_PERSONA, j.EDAD, j.SALARIO, s.RIESGO_PONDERADO,
         j.ID_EMPRESA, j.NOMBRE_EMPRESA, j.FECHA, j.MONTO
  FROM jc j JOIN scored s ON j.ID_PERSONA = s.ID_CLIENTE),
filtered AS (SELECT * FROM wide WHERE MONTO > 500 AND NOMBRE_EMPRESA = 'Amazon'),
segments AS (
  SELECT * FROM (VALUES (1, 30, 39, 1000.0, 5000.0), (2, 40, 49, 2500.0, 7000.0), (3, 50, 60, 3500.0, 10000.0))
    AS s(SEGMENTO, EDAD_MIN, EDAD_MAX, SALARIO_MIN, SALARIO_MAX)),
reports AS (
  SELECT CAST(g.SEGMENTO AS INTEGER) AS REPORTE, f.*
  FROM filtered f JOIN segments g
    ON f.EDAD BETWEEN g.EDAD_MIN AND g.EDAD_MAX AND f.SALARIO BETWEEN g.SALARIO_MIN AND g.SALARIO_MAX)"""
CLEAN = FLAT + ",\nrisk AS (SELECT * FROM credit_risk)" + _CLEAN_RULES

FLATTEN_FEED_SQL = "WITH " + FLAT + " SELECT * FROM flat"
MODEL_TRANSACTIONS_SQL = "WITH " + FLAT + " SELECT ID_PERSONA, ID_EMPRESA, FECHA, MONTO FROM flat"
MODEL_PERSONS_SQL = "WITH " + FLAT + " SELECT ID_PERSONA, NOMBRE_PERSONA, EDAD, SALARIO FROM flat"
MODEL_COMPANIES_SQL = "WITH " + FLAT + " SELECT ID_EMPRESA, NOMBRE_EMPRESA FROM flat"

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN + " SELECT * FROM tx"
DEDUP_PERSONS_SQL = "WITH " + CLEAN + " SELECT * FROM dedup_p"
CLEAN_PERSONS_SQL = "WITH " + CLEAN + " SELECT * FROM persons"
CLEAN_COMPANIES_SQL = "WITH " + CLEAN + " SELECT * FROM companies"
WEIGHTED_RISK_SQL = "WITH " + CLEAN + " SELECT * FROM scored"
JOIN_PERSON_SQL = "WITH " + CLEAN + " SELECT * FROM jp"
JOIN_COMPANY_SQL = "WITH " + CLEAN + " SELECT * FROM jc"
JOIN_RISK_SQL = "WITH " + CLEAN + " SELECT * FROM wide"
FILTER_MERCHANT_AMOUNT_SQL = "WITH " + CLEAN + " SELECT * FROM filtered"
REPORT_SEGMENT_SQL = {
    n: "WITH " + CLEAN + f" SELECT * EXCLUDE (REPORTE) FROM reports WHERE REPORTE = {n}" for n in (1, 2, 3)
}
BANKING_REPORTS_SQL = "WITH " + CLEAN + " SELECT * FROM reports"

# Reports as read back from '|'-separated ISO-8859-1 CSV: outer spaces trimmed,
# characters outside Latin-1 replaced by '?', empty text read as null.
_LATIN1 = "NULLIF(regexp_replace(trim({c}), '[^\\x{{00}}-\\x{{FF}}]', '?', 'g'), '')"
WRITE_SEGMENT_REPORTS_SQL = (
    "WITH "
    + CLEAN
    + " SELECT REPORTE, ID_PERSONA, "
    + _LATIN1.format(c="NOMBRE_PERSONA")
    + " AS NOMBRE_PERSONA, EDAD, SALARIO, RIESGO_PONDERADO, ID_EMPRESA, "
    + _LATIN1.format(c="NOMBRE_EMPRESA")
    + " AS NOMBRE_EMPRESA, "
    + _LATIN1.format(c="FECHA")
    + " AS FECHA, MONTO FROM reports"
)

SEGMENT_ASSIGNMENT_SQL = "WITH " + CLEAN + """
SELECT w.*, CAST(g.SEGMENTO AS INTEGER) AS SEGMENTO
FROM wide w LEFT JOIN segments g
  ON w.EDAD BETWEEN g.EDAD_MIN AND g.EDAD_MAX AND w.SALARIO BETWEEN g.SALARIO_MIN AND g.SALARIO_MAX"""

SEGMENT_SUMMARY_SQL = "WITH " + CLEAN + """
SELECT CAST(g.SEGMENTO AS INTEGER) AS REPORTE,
       CAST(count(r.REPORTE) AS BIGINT) AS filas,
       CAST(count(DISTINCT r.ID_PERSONA) AS BIGINT) AS personas,
       coalesce(sum(r.MONTO), 0.0) AS monto_total,
       avg(r.RIESGO_PONDERADO) AS riesgo_medio
FROM segments g LEFT JOIN reports r ON r.REPORTE = g.SEGMENTO
GROUP BY g.SEGMENTO"""

SEGMENT_COUNTS_ALL_MERCHANTS_SQL = "WITH " + CLEAN + """
SELECT w.ID_EMPRESA, w.NOMBRE_EMPRESA, CAST(g.SEGMENTO AS INTEGER) AS REPORTE, CAST(count(*) AS BIGINT) AS filas
FROM wide w JOIN segments g
  ON w.EDAD BETWEEN g.EDAD_MIN AND g.EDAD_MAX AND w.SALARIO BETWEEN g.SALARIO_MIN AND g.SALARIO_MAX
WHERE w.MONTO > 500
GROUP BY 1, 2, 3"""

STEP_ROW_COUNTS_SQL = "WITH " + CLEAN + """
SELECT 'feed' AS ETAPA, CAST(count(*) AS BIGINT) AS filas FROM flat
UNION ALL SELECT 'transacciones_limpias', count(*) FROM tx
UNION ALL SELECT 'empresas_limpias', count(*) FROM companies
UNION ALL SELECT 'personas_limpias', count(*) FROM persons
UNION ALL SELECT 'riesgo', count(*) FROM credit_risk
UNION ALL SELECT 'tablon', count(*) FROM jc
UNION ALL SELECT 'tablon_riesgo', count(*) FROM wide
UNION ALL SELECT 'tablon_filtrado', count(*) FROM filtered
UNION ALL SELECT 'reporte_1', count(*) FROM reports WHERE REPORTE = 1
UNION ALL SELECT 'reporte_2', count(*) FROM reports WHERE REPORTE = 2
UNION ALL SELECT 'reporte_3', count(*) FROM reports WHERE REPORTE = 3"""

RISK_COVERAGE_AUDIT_SQL = "WITH " + CLEAN + """,
k AS (SELECT ID_CLIENTE, count(*) AS k, count(*) FILTER (WHERE RIESGO_PONDERADO IS NULL) AS k_null
      FROM scored WHERE ID_CLIENTE IS NOT NULL GROUP BY 1),
per AS (SELECT j.ID_PERSONA, count(*) AS n FROM jc j GROUP BY 1),
m AS (SELECT per.ID_PERSONA, per.n, coalesce(k.k, 0) AS k, coalesce(k.k_null, 0) AS k_null
      FROM per LEFT JOIN k ON per.ID_PERSONA = k.ID_CLIENTE)
SELECT 'personas_sin_riesgo' AS medida, CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS valor FROM m
UNION ALL SELECT 'personas_riesgo_repetido', count(*) FILTER (WHERE k >= 2) FROM m
UNION ALL SELECT 'filas_sin_riesgo', coalesce(sum(n) FILTER (WHERE k = 0), 0) FROM m
UNION ALL SELECT 'filas_extra_por_repeticion', (SELECT count(*) FROM wide) - coalesce(sum(n) FILTER (WHERE k >= 1), 0) FROM m
UNION ALL SELECT 'filas_riesgo_nulo', (SELECT count(*) FROM wide WHERE RIESGO_PONDERADO IS NULL)"""

PERSON_SPEND_WITH_RISK_SQL = "WITH " + CLEAN + """,
s AS (SELECT ID_CLIENTE, min(RIESGO_PONDERADO) AS riesgo_min, max(RIESGO_PONDERADO) AS riesgo_max
      FROM scored GROUP BY 1)
SELECT j.ID_PERSONA, CAST(count(*) AS BIGINT) AS transacciones, sum(j.MONTO) AS monto_total,
       any_value(s.riesgo_min) AS riesgo_min, any_value(s.riesgo_max) AS riesgo_max
FROM jc j LEFT JOIN s ON j.ID_PERSONA = s.ID_CLIENTE
GROUP BY j.ID_PERSONA"""

MERCHANT_DAILY_AMOUNTS_SQL = "WITH " + CLEAN + """
SELECT ID_EMPRESA, FECHA, CAST(count(*) AS BIGINT) AS transacciones, sum(MONTO) AS monto_total
FROM tx GROUP BY ID_EMPRESA, FECHA"""

MERCHANT_AMOUNT_SUMMARY_SQL = "WITH " + FLAT + """
SELECT ID_EMPRESA, CAST(count(MONTO) AS BIGINT) AS n_montos, sum(MONTO) AS monto_total, max(MONTO) AS monto_maximo
FROM flat GROUP BY ID_EMPRESA"""

DUPLICATE_TRANSACTIONS_SQL = "WITH " + FLAT + """
SELECT ID_PERSONA, ID_EMPRESA, MONTO, FECHA, CAST(count(*) AS BIGINT) AS count
FROM flat GROUP BY ID_PERSONA, ID_EMPRESA, MONTO, FECHA HAVING count(*) > 1"""

DUPLICATE_COMPANIES_SQL = "WITH " + FLAT + """
SELECT ID_EMPRESA, CAST(count(*) AS BIGINT) AS count FROM flat GROUP BY ID_EMPRESA HAVING count(*) > 1"""

DUPLICATE_PERSON_TOTAL_SQL = "WITH " + FLAT + """
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS Total_Registros_Duplicados
FROM (SELECT count(*) AS c FROM flat GROUP BY ID_PERSONA HAVING count(*) > 1)"""

PERSON_ATTRIBUTE_CONFLICTS_SQL = "WITH " + FLAT + """
SELECT ID_PERSONA, CAST(count(*) AS BIGINT) AS versiones, CAST(sum(n) AS BIGINT) AS filas FROM (
  SELECT ID_PERSONA, NOMBRE_PERSONA, EDAD, SALARIO, count(*) AS n FROM flat
  WHERE ID_PERSONA IS NOT NULL GROUP BY ALL)
GROUP BY ID_PERSONA HAVING count(*) > 1"""

REJECT_TRANSACTIONS_SQL = "WITH " + FLAT + """
SELECT ID_PERSONA, ID_EMPRESA, FECHA, MONTO,
       CASE WHEN ID_PERSONA IS NULL THEN 'ID_PERSONA nulo'
            WHEN ID_EMPRESA IS NULL THEN 'ID_EMPRESA nulo'
            ELSE 'MONTO fuera de rango' END AS MOTIVO
FROM flat
WHERE NOT coalesce(ID_PERSONA IS NOT NULL AND ID_EMPRESA IS NOT NULL AND MONTO BETWEEN 0 AND 100000, false)"""

REJECT_PERSONS_SQL = "WITH " + CLEAN + """
SELECT *, CASE WHEN ID_PERSONA IS NULL THEN 'ID_PERSONA nulo'
               WHEN NOT coalesce(SALARIO BETWEEN 0 AND 100000, false) THEN 'SALARIO fuera de rango'
               ELSE 'EDAD fuera de rango' END AS MOTIVO
FROM dedup_p
WHERE NOT coalesce(ID_PERSONA IS NOT NULL AND SALARIO BETWEEN 0 AND 100000 AND EDAD BETWEEN 1 AND 59, false)"""

PERSONS_AGE_PLUS_FIVE_SQL = "WITH " + CLEAN + " SELECT *, EDAD + 5 AS EDAD_MAS_5 FROM persons"

CONFORM_PERSONS_SCHEMA_SQL = "WITH " + FLAT + """
SELECT ID_PERSONA, NOMBRE_PERSONA, TRY_CAST(EDAD AS INTEGER) AS EDAD, SALARIO FROM flat"""

PREVIEW_FEED_SQL = """
SELECT RECIBIDO, struct_extract(EMPRESA, 'ID_EMPRESA') AS ID_EMPRESA,
       struct_extract(EMPRESA, 'NOMBRE_EMPRESA') AS NOMBRE_EMPRESA,
       struct_extract(PERSONA, 'ID_PERSONA') AS ID_PERSONA,
       struct_extract(PERSONA, 'NOMBRE_PERSONA') AS NOMBRE_PERSONA,
       struct_extract(PERSONA, 'EDAD') AS EDAD, struct_extract(PERSONA, 'SALARIO') AS SALARIO,
       struct_extract(TRANSACCION, 'FECHA') AS FECHA, struct_extract(TRANSACCION, 'MONTO') AS MONTO
FROM bank_feed
ORDER BY RECIBIDO, ID_EMPRESA NULLS LAST, NOMBRE_EMPRESA NULLS LAST, ID_PERSONA NULLS LAST,
         NOMBRE_PERSONA NULLS LAST, EDAD NULLS LAST, SALARIO NULLS LAST, FECHA NULLS LAST, MONTO NULLS LAST
LIMIT 20"""

FEED_COLUMN_PROFILE_SQL = "WITH " + FLAT + """
SELECT 'ID_EMPRESA' AS columna, CAST(count(*) - count(ID_EMPRESA) AS BIGINT) AS nulos,
       CAST(min(ID_EMPRESA) AS DOUBLE) AS minimo, CAST(max(ID_EMPRESA) AS DOUBLE) AS maximo FROM flat
UNION ALL SELECT 'NOMBRE_EMPRESA', count(*) - count(NOMBRE_EMPRESA), NULL, NULL FROM flat
UNION ALL SELECT 'ID_PERSONA', count(*) - count(ID_PERSONA), min(ID_PERSONA), max(ID_PERSONA) FROM flat
UNION ALL SELECT 'NOMBRE_PERSONA', count(*) - count(NOMBRE_PERSONA), NULL, NULL FROM flat
UNION ALL SELECT 'EDAD', count(*) - count(EDAD), min(EDAD), max(EDAD) FROM flat
UNION ALL SELECT 'SALARIO', count(*) - count(SALARIO), min(SALARIO), max(SALARIO) FROM flat
UNION ALL SELECT 'FECHA', count(*) - count(FECHA), NULL, NULL FROM flat
UNION ALL SELECT 'MONTO', count(*) - count(MONTO), min(MONTO), max(MONTO) FROM flat"""

# Profiles print counts as integers and doubles in their shortest text with
# at least one decimal; every value in these inputs stays below 1e7.
PROFILE_TRANSACTIONS_SQL = "WITH " + FLAT + """,
a AS (SELECT count(*) AS n, count(*) - count(ID_PERSONA) AS np, count(*) - count(ID_EMPRESA) AS ne,
             min(MONTO) AS lo, max(MONTO) AS hi, count(*) - count(FECHA) AS nf FROM flat)
SELECT 'Total de registros' AS Metrica, CAST(n AS VARCHAR) AS Valor FROM a
UNION ALL SELECT 'ID_PERSONA nulos', CAST(np AS VARCHAR) FROM a
UNION ALL SELECT 'ID_EMPRESA nulos', CAST(ne AS VARCHAR) FROM a
UNION ALL SELECT 'Monto mínimo', CAST(lo AS VARCHAR) FROM a
UNION ALL SELECT 'Monto máximo', CAST(hi AS VARCHAR) FROM a
UNION ALL SELECT 'Fechas nulas', CAST(nf AS VARCHAR) FROM a
UNION ALL SELECT 'Rango de monto', '[0 - ' || CAST(coalesce(hi, 0.0) AS VARCHAR) || ')' FROM a"""

PROFILE_COMPANIES_SQL = "WITH " + FLAT + """
SELECT 'ID_EMPRESA nulos' AS Metrica, CAST(count(*) - count(ID_EMPRESA) AS VARCHAR) AS Valor FROM flat"""

PROFILE_PERSONS_SQL = "WITH " + FLAT + """,
a AS (SELECT count(*) AS n, count(*) - count(ID_PERSONA) AS np, min(SALARIO) AS smin, max(SALARIO) AS smax,
             min(EDAD) AS emin, max(EDAD) AS emax FROM flat),
d AS (SELECT coalesce(sum(c), 0) AS dup FROM (SELECT count(*) AS c FROM flat GROUP BY ID_PERSONA HAVING count(*) > 1))
SELECT 'Total de registros' AS Metrica, CAST(n AS VARCHAR) AS Valor FROM a
UNION ALL SELECT 'ID_PERSONA nulos', CAST(np AS VARCHAR) FROM a
UNION ALL SELECT 'Salario mínimo', CAST(smin AS VARCHAR) FROM a
UNION ALL SELECT 'Salario máximo', CAST(smax AS VARCHAR) FROM a
UNION ALL SELECT 'Edad mínimo', CAST(emin AS VARCHAR) FROM a
UNION ALL SELECT 'Edad máximo', CAST(emax AS VARCHAR) FROM a
UNION ALL SELECT 'Rango de salario', '[0 - ' || CAST(coalesce(smax, 0.0) AS VARCHAR) || ']' FROM a
UNION ALL SELECT 'Rango de edad', '[' || CAST(coalesce(emin, 0) AS VARCHAR) || ' - ' || CAST(coalesce(emax, 0) AS VARCHAR) || ']' FROM a
UNION ALL SELECT 'Total registros duplicados', CAST(dup AS VARCHAR) FROM d"""

# Bureau ranges truncate toward zero; NaN, out-of-range or missing bounds print 0.
_TRUNC = "coalesce(CASE WHEN isnan({c}) OR abs({c}) >= 2147483648 THEN NULL ELSE CAST(trunc({c}) AS BIGINT) END, 0)"
PROFILE_RISK_SQL = "WITH a AS (SELECT count(*) AS n, count(*) - count(ID_CLIENTE) AS ni, " + ", ".join(
    f"min(RIESGO_CENTRAL_{i}) AS lo{i}, max(RIESGO_CENTRAL_{i}) AS hi{i}" for i in (1, 2, 3)
) + """ FROM credit_risk)
SELECT 'Total de registros' AS Metrica, CAST(n AS VARCHAR) AS Valor FROM a
UNION ALL SELECT 'ID_CLIENTE nulos', CAST(ni AS VARCHAR) FROM a
""" + "\n".join(
    f"UNION ALL SELECT 'Rango Riesgo Central {i}', '[' || CAST({_TRUNC.format(c=f'lo{i}')} AS VARCHAR) || ' - ' || "
    f"CAST({_TRUNC.format(c=f'hi{i}')} AS VARCHAR) || ']' FROM a"
    for i in (1, 2, 3)
)

BANKING_QUALITY_AUDIT_SQL = (
    "SELECT 'transacciones' AS PERFIL, * FROM (" + PROFILE_TRANSACTIONS_SQL + ")"
    " UNION ALL SELECT 'empresas', * FROM (" + PROFILE_COMPANIES_SQL + ")"
    " UNION ALL SELECT 'personas', * FROM (" + PROFILE_PERSONS_SQL + ")"
    " UNION ALL SELECT 'riesgo', * FROM (" + PROFILE_RISK_SQL + ")"
)

# Text read as a number: spaces aside, a signed decimal with optional exponent.
_NUMBER = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
SALES_ABOVE_THRESHOLD_SQL = f"SELECT producto, ventas FROM ventas_producto WHERE {_NUMBER.format(c='ventas')} > 1000"
PRODUCT_SALES_VIEW_SQL = f"SELECT producto, sum({_NUMBER.format(c='ventas')}) AS total_ventas FROM ventas_producto GROUP BY producto"

# Landed JSON lines: one complete object per line, fields typed by JSON kind.
_OBJ = (
    "(json_valid(line) AND regexp_matches(line, '^\\s*\\{') AND regexp_matches(line, '\\}\\s*$')"
    " AND NOT regexp_matches(line, ',\\s*[\\]}]'))"
)
_INT = "CASE WHEN json_type(line, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '{p}') AS BIGINT) END"
_DBL = "CASE WHEN json_type(line, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '{p}') AS DOUBLE) END"
_STR = "CASE WHEN json_type(line, '{p}') = 'VARCHAR' THEN json_extract_string(line, '{p}') END"
FEED_JSON_INGEST_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(
        [
            _INT.format(p="$.EMPRESA.ID_EMPRESA") + " AS ID_EMPRESA",
            _STR.format(p="$.EMPRESA.NOMBRE_EMPRESA") + " AS NOMBRE_EMPRESA",
            _INT.format(p="$.PERSONA.ID_PERSONA") + " AS ID_PERSONA",
            _STR.format(p="$.PERSONA.NOMBRE_PERSONA") + " AS NOMBRE_PERSONA",
            _INT.format(p="$.PERSONA.EDAD") + " AS EDAD",
            _DBL.format(p="$.PERSONA.SALARIO") + " AS SALARIO",
            _STR.format(p="$.TRANSACCION.FECHA") + " AS FECHA",
            _DBL.format(p="$.TRANSACCION.MONTO") + " AS MONTO",
        ]
    )
    + f" FROM feed_json_lines WHERE trim(line) <> '' AND {_OBJ}"
)
FEED_JSON_QUARANTINE_SQL = f"SELECT file_name, line_no, line FROM feed_json_lines WHERE trim(line) <> '' AND NOT {_OBJ}"

# Bureau CSV lines: header on line 1, blank lines skipped, quotes stripped.
_CELLS = """cells AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '\\r$', ''), ';') AS c
  FROM risk_csv_lines
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\\r$', '')) <> '')"""
_CELL = "NULLIF(regexp_replace(c[{i}], '^\"(.*)\"$', '\\1'), '')"
_ID = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
SCAN_RISK_CSV_HEADER_SQL = "WITH " + _CELLS + " SELECT file_name, line_no, " + ", ".join(
    f"{_CELL.format(i=i + 1)} AS {n}"
    for i, n in enumerate(["ID_CLIENTE", "RIESGO_CENTRAL_1", "RIESGO_CENTRAL_2", "RIESGO_CENTRAL_3"])
) + " FROM cells"
_RISK_TYPED = ", ".join(
    [_ID.format(x=_CELL.format(i=1)) + " AS ID_CLIENTE"]
    + [_NUMBER.format(c=_CELL.format(i=i + 1)) + f" AS RIESGO_CENTRAL_{i}" for i in (1, 2, 3)]
)
RISK_CSV_INGEST_SQL = "WITH " + _CELLS + " SELECT file_name, line_no, " + _RISK_TYPED + " FROM cells"
RISK_CSV_BAD_LINES_SQL = "WITH " + _CELLS + " SELECT file_name, line_no, line FROM cells WHERE len(c) <> 4 OR " + " OR ".join(
    [f"({_CELL.format(i=1)} IS NOT NULL AND {_ID.format(x=_CELL.format(i=1))} IS NULL)"]
    + [
        f"({_CELL.format(i=i + 1)} IS NOT NULL AND {_NUMBER.format(c=_CELL.format(i=i + 1))} IS NULL)"
        for i in (1, 2, 3)
    ]
)

# The reports built from the landed files: the parsed JSON-lines feed and the
# typed bureau CSV take the places of the flat feed and the bureau table.
_PARSED_FEED = FEED_JSON_INGEST_SQL.replace("SELECT file_name, line_no, ", "SELECT ", 1)
BANKING_REPORTS_FROM_FILES_SQL = (
    "WITH flat AS (" + _PARSED_FEED + "), " + _CELLS
    + ", risk AS (SELECT " + _RISK_TYPED + " FROM cells)"
    + _CLEAN_RULES + " SELECT * FROM reports"
)

FECHA_FORMATS_SQL = "WITH " + FLAT + """
SELECT CASE WHEN FECHA IS NULL THEN NULL
            WHEN regexp_full_match(FECHA, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'YYYY-MM-DD'
            WHEN regexp_full_match(FECHA, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'DD/MM/YYYY'
            WHEN regexp_full_match(FECHA, '[0-9]{8}') THEN 'YYYYMMDD'
            WHEN regexp_full_match(FECHA, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'YYYY-MM-DDT00:00:00'
            ELSE 'otro' END AS formato,
       CAST(count(*) AS BIGINT) AS filas
FROM flat GROUP BY 1"""

MERCHANT_NAME_VARIANTS_SQL = "WITH " + FLAT + """
SELECT ID_EMPRESA, CAST(count(DISTINCT coalesce(NOMBRE_EMPRESA, chr(0) || 'null')) AS BIGINT) AS variantes,
       CAST(count(*) AS BIGINT) AS filas,
       min(NOMBRE_EMPRESA) AS nombre_elegido
FROM flat WHERE ID_EMPRESA IS NOT NULL
GROUP BY ID_EMPRESA
HAVING count(DISTINCT coalesce(NOMBRE_EMPRESA, chr(0) || 'null')) > 1"""

# Purchase date from the known text forms of FECHA.
_PURCHASE_DATE = (
    "CAST(coalesce(try_strptime({f}, '%Y-%m-%d'), try_strptime({f}, '%d/%m/%Y'), try_strptime({f}, '%Y%m%d'),"
    " try_strptime({f}, '%Y-%m-%dT%H:%M:%S')) AS DATE)"
)
LATE_ARRIVALS_SQL = f"""
WITH a AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', RECIBIDO) AS DATE)) AS DATE) AS mes_llegada,
         CAST(timezone('UTC', RECIBIDO) AS DATE) - {_PURCHASE_DATE.format(f="struct_extract(TRANSACCION, 'FECHA')")} AS retraso
  FROM bank_feed)
SELECT mes_llegada, CAST(count(*) AS BIGINT) AS filas, CAST(count(*) FILTER (WHERE retraso > 1) AS BIGINT) AS tardias,
       max(retraso) AS max_dias_retraso
FROM a GROUP BY mes_llegada"""

DELIVERY_REPEATS_SQL = """
WITH f AS (SELECT RECIBIDO, """ + FLAT_SELECT.strip().removeprefix("SELECT").rsplit("FROM", 1)[0] + """ FROM bank_feed),
s AS (SELECT RECIBIDO, ID_EMPRESA, NOMBRE_EMPRESA, ID_PERSONA, NOMBRE_PERSONA, EDAD, SALARIO, FECHA, MONTO, count(*) AS n
      FROM f GROUP BY ALL),
r AS (SELECT count(*) AS stamps, sum(n) AS rows
      FROM s GROUP BY ID_EMPRESA, NOMBRE_EMPRESA, ID_PERSONA, NOMBRE_PERSONA, EDAD, SALARIO, FECHA, MONTO)
SELECT 'copias_identicas' AS medida, CAST(coalesce(sum(rows - stamps), 0) AS BIGINT) AS valor FROM r
UNION ALL SELECT 'reenvios', CAST(coalesce(sum(stamps - 1), 0) AS BIGINT) FROM r"""

NULL_FLAG_SQL = f"""
SELECT (ID_EMPRESA IS NULL)::INT, (NOMBRE_EMPRESA IS NULL)::INT, (ID_PERSONA IS NULL)::INT, (NOMBRE_PERSONA IS NULL)::INT,
       (EDAD IS NULL)::INT, (SALARIO IS NULL)::INT, (FECHA IS NULL)::INT, (MONTO IS NULL)::INT, count(*)
FROM ({FLATTEN_FEED_SQL}) GROUP BY ALL"""

UNUSUAL_PURCHASES_SQL = f"""
SELECT * EXCLUDE (lo, hi) FROM (
    SELECT *, avg(MONTO) OVER w AS media, stddev_samp(MONTO) OVER w AS desviacion, min(MONTO) OVER w AS lo, max(MONTO) OVER w AS hi
    FROM ({CLEAN_TRANSACTIONS_SQL}) WINDOW w AS (PARTITION BY ID_PERSONA))
WHERE lo < hi AND MONTO > media + 3 * desviacion"""

PERSONS_HISTORY_SQL = """
WITH sent AS (
    SELECT PERSONA.ID_PERSONA id, PERSONA.NOMBRE_PERSONA n, PERSONA.EDAD e, PERSONA.SALARIO s, RECIBIDO r
    FROM bank_feed WHERE PERSONA.ID_PERSONA IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, r ORDER BY n NULLS LAST, e NULLS LAST, s NULLS LAST) = 1),
changes AS (
    SELECT * FROM sent WINDOW w AS (PARTITION BY id ORDER BY r)
    QUALIFY row_number() OVER w = 1 OR n IS DISTINCT FROM lag(n) OVER w
        OR e IS DISTINCT FROM lag(e) OVER w OR s IS DISTINCT FROM lag(s) OVER w)
SELECT id, n, e, s, r, lead(r) OVER (PARTITION BY id ORDER BY r) FROM changes"""

CARDHOLDER_RETENTION_SQL = f"""
WITH months AS (
    SELECT DISTINCT ID_PERSONA id, date_trunc('month', coalesce(
        try_strptime(FECHA, '%Y-%m-%d'), try_strptime(FECHA, '%d/%m/%Y'), try_strptime(FECHA, '%Y%m%d'), try_strptime(FECHA, '%Y-%m-%dT%H:%M:%S')))::DATE m
    FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE m IS NOT NULL),
cohorts AS (SELECT *, min(m) OVER (PARTITION BY id) c FROM months)
SELECT c, datediff('month', c, m)::INT k, count(*), count(*) / any_value(size)
FROM cohorts JOIN (SELECT c, count(DISTINCT id) size FROM cohorts GROUP BY c) USING (c) GROUP BY c, k"""

MERCHANT_AFFINITY_SQL = f"""
WITH c AS (SELECT DISTINCT ID_EMPRESA, ID_PERSONA FROM ({CLEAN_TRANSACTIONS_SQL})),
     n AS (SELECT ID_EMPRESA, count(*) AS personas FROM c GROUP BY ID_EMPRESA),
     p AS (SELECT a.ID_EMPRESA AS e1, b.ID_EMPRESA AS e2, count(*) AS comunes
           FROM c a JOIN c b ON a.ID_PERSONA = b.ID_PERSONA AND a.ID_EMPRESA < b.ID_EMPRESA GROUP BY e1, e2)
SELECT e1 AS ID_EMPRESA_1, e2 AS ID_EMPRESA_2, comunes AS personas_comunes,
       comunes / (n1.personas + n2.personas - comunes) AS similitud
FROM p JOIN n n1 ON n1.ID_EMPRESA = e1 JOIN n n2 ON n2.ID_EMPRESA = e2"""

INCREMENTAL_RISK_UPSERT_SQL = f"""
WITH good AS (
    SELECT *, row_number() OVER (PARTITION BY ID_CLIENTE ORDER BY file_name DESC, line_no DESC) AS place
    FROM ({RISK_CSV_INGEST_SQL}) ANTI JOIN ({RISK_CSV_BAD_LINES_SQL}) USING (file_name, line_no)
    WHERE ID_CLIENTE IS NOT NULL)
SELECT CAST(ID_CLIENTE AS BIGINT) AS ID_CLIENTE, RIESGO_CENTRAL_1, RIESGO_CENTRAL_2, RIESGO_CENTRAL_3 FROM good WHERE place = 1
UNION ALL
SELECT ID_CLIENTE, RIESGO_CENTRAL_1, RIESGO_CENTRAL_2, RIESGO_CENTRAL_3 FROM credit_risk
WHERE ID_CLIENTE IS NULL OR ID_CLIENTE NOT IN (SELECT ID_CLIENTE FROM good)"""


RISK_AT_PURCHASE_SQL = "WITH " + CLEAN + f""",
good AS (
    SELECT CAST(ID_CLIENTE AS BIGINT) AS ID_CLIENTE, RIESGO_CENTRAL_1, RIESGO_CENTRAL_2, RIESGO_CENTRAL_3, mes,
           row_number() OVER (PARTITION BY ID_CLIENTE, mes ORDER BY file_name DESC, line_no DESC) AS place
    FROM (SELECT *, CAST(try_strptime(regexp_extract(file_name, '[0-9]{{6}}') || '01', '%Y%m%d') AS DATE) AS mes
          FROM ({RISK_CSV_INGEST_SQL}) ANTI JOIN ({RISK_CSV_BAD_LINES_SQL}) USING (file_name, line_no))
    WHERE ID_CLIENTE IS NOT NULL AND mes IS NOT NULL),
buys AS (SELECT * FROM (SELECT *, row_number() OVER () AS n, {_PURCHASE_DATE.format(f="FECHA")} AS dia FROM tx) WHERE dia IS NOT NULL),
newest AS (SELECT n, max(mes) AS mes FROM buys JOIN good ON ID_CLIENTE = ID_PERSONA AND mes <= dia GROUP BY n),
held AS (
    SELECT b.*, g.* EXCLUDE (mes, place) FROM buys b JOIN newest USING (n) JOIN good g ON g.ID_CLIENTE = b.ID_PERSONA AND g.mes = newest.mes AND place = 1
    UNION ALL
    SELECT b.*, r.ID_CLIENTE, r.RIESGO_CENTRAL_1, r.RIESGO_CENTRAL_2, r.RIESGO_CENTRAL_3
    FROM (SELECT * FROM buys ANTI JOIN newest USING (n)) b LEFT JOIN credit_risk r ON r.ID_CLIENTE = b.ID_PERSONA)
SELECT ID_PERSONA, ID_EMPRESA, FECHA, MONTO, dia, {_SCORE} AS RIESGO_PONDERADO FROM held"""

MONTHLY_MERCHANT_RANKING_SQL = "WITH " + CLEAN + f""",
totals AS (
    SELECT CAST(date_trunc('month', {_PURCHASE_DATE.format(f="FECHA")}) AS DATE) AS mes, ID_EMPRESA, round(sum(CAST(MONTO AS DECIMAL(18, 6))), 2)::DOUBLE AS monto_total
    FROM tx WHERE {_PURCHASE_DATE.format(f="FECHA")} IS NOT NULL GROUP BY 1, 2),
places AS (SELECT *, rank() OVER (PARTITION BY mes ORDER BY monto_total DESC) AS puesto FROM totals)
SELECT p.mes, p.ID_EMPRESA, c.NOMBRE_EMPRESA, p.monto_total, p.puesto, q.puesto AS puesto_anterior
FROM places p JOIN companies c ON c.ID_EMPRESA = p.ID_EMPRESA
LEFT JOIN places q ON q.ID_EMPRESA = p.ID_EMPRESA AND q.mes + INTERVAL 1 MONTH = p.mes"""

FEED_DRIFT_SQL = "WITH values_sent AS (" + """
    UNPIVOT (SELECT CAST(date_trunc('month', timezone('UTC', RECIBIDO)) AS DATE) AS mes, coalesce(TRANSACCION.MONTO, 'nan') AS MONTO,
                    coalesce(PERSONA.EDAD::DOUBLE, 'nan') AS EDAD, coalesce(PERSONA.SALARIO, 'nan') AS SALARIO FROM bank_feed)
    ON MONTO, EDAD, SALARIO INTO NAME columna VALUE x),
months AS (SELECT mes, columna, count(*) FILTER (NOT isnan(x)) AS valores, avg(isnan(x)::INT) AS nulos FROM values_sent GROUP BY ALL),
pairs AS (SELECT m.*, b.mes AS antes, b.valores AS valores_antes FROM months m JOIN months b ON b.columna = m.columna AND b.mes + INTERVAL 1 MONTH = m.mes),
steps AS (
    SELECT p.mes, p.columna, x, sum((v.mes = p.mes)::INT) / max(p.valores) - sum((v.mes = p.antes)::INT) / max(p.valores_antes) AS step
    FROM pairs p JOIN values_sent v ON v.columna = p.columna AND v.mes IN (p.mes, p.antes) AND NOT isnan(x)
    WHERE p.valores > 0 AND p.valores_antes > 0 GROUP BY ALL),
apart AS (SELECT mes, columna, abs(sum(step) OVER (PARTITION BY mes, columna ORDER BY x)) AS d FROM steps)
SELECT p.mes, p.columna, p.valores, p.nulos, max(d) AS distancia FROM pairs p LEFT JOIN apart USING (mes, columna) GROUP BY ALL"""

REPORT_CHANGES_SQL = f"""
WITH antes AS (WITH bank_feed AS (SELECT * FROM main.bank_feed WHERE RECIBIDO < TIMESTAMPTZ '2025-07-01 00:00:00+00') {BANKING_REPORTS_SQL.replace("WITH", ",", 1)})
SELECT * EXCLUDE (ahora), count(*) FILTER (NOT ahora) AS veces_antes, count(*) FILTER (ahora) AS veces_ahora
FROM (SELECT *, false AS ahora FROM antes UNION ALL SELECT *, true FROM ({BANKING_REPORTS_SQL}))
GROUP BY ALL HAVING veces_antes != veces_ahora"""

LINKED_CARDHOLDERS_SQL = "WITH " + CLEAN + """,
plain AS (
    SELECT *, list_sort(list_filter(regexp_split_to_array(lower(strip_accents(NOMBRE_PERSONA)), '\\s+'), lambda w: w != '')) AS w
    FROM dedup_p WHERE ID_PERSONA IS NOT NULL AND SALARIO > 0 AND NOT isnan(SALARIO)),
pairs AS (
    SELECT a.ID_PERSONA AS a, b.ID_PERSONA AS b, a.NOMBRE_PERSONA AS one, b.NOMBRE_PERSONA AS other, a.w AS v, b.w AS w
    FROM plain a JOIN plain b ON a.ID_PERSONA < b.ID_PERSONA AND abs(a.EDAD - b.EDAD) <= 1 AND len(a.w) = len(b.w) AND len(a.w) > 0
    WHERE 5 * least(a.SALARIO, b.SALARIO) >= 4 * greatest(a.SALARIO, b.SALARIO)),
spots AS (SELECT *, unnest(range(1, len(v) + 1)) AS i FROM pairs WHERE v != w),
tries AS (SELECT *, unnest(range(1, len(w) + 1)) AS j FROM spots)
SELECT a, b, one, other, 0 AS letras FROM pairs WHERE v = w
UNION ALL
SELECT DISTINCT a, b, one, other, 1 FROM tries
WHERE list_concat(v[:i - 1], v[i + 1:]) = list_concat(w[:j - 1], w[j + 1:]) AND levenshtein(v[i], w[j]) = 1"""

EVENT_VISITS_SQL = """
WITH seen AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTES, true)::INT AS starts FROM seen),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS inicio, max(ts) AS fin, count(*) AS eventos FROM numbered GROUP BY user_id, visit"""

PURCHASE_BURSTS_SQL = "WITH " + """
valid AS (
    SELECT DISTINCT PERSONA.ID_PERSONA AS p, RECIBIDO AS t, EMPRESA.ID_EMPRESA AS e, TRANSACCION.FECHA AS f, TRANSACCION.MONTO AS m
    FROM bank_feed WHERE p IS NOT NULL AND e IS NOT NULL AND m BETWEEN 0 AND 100000),
around AS (
    SELECT DISTINCT now.p, now.t, v.e, v.f, v.m FROM (SELECT DISTINCT p, t FROM valid) now
    JOIN valid v ON v.p = now.p AND v.t > now.t - INTERVAL 30 MINUTES AND v.t <= now.t)
SELECT p AS ID_PERSONA, t AS RECIBIDO, count(*) AS compras, count(DISTINCT e) AS comercios, sum(m) AS monto_total
FROM around GROUP BY ALL HAVING compras >= 3"""

FEED_BY_MERCHANT_AND_DATE_SQL = f"SELECT *, {_PURCHASE_DATE.format(f='FECHA')} AS dia FROM ({FLATTEN_FEED_SQL})"

EXPIRE_PERSONAL_DATA_SQL = """
WITH f AS (
  SELECT RECIBIDO, timezone('UTC', RECIBIDO) AS llegada, EMPRESA.ID_EMPRESA, EMPRESA.NOMBRE_EMPRESA, PERSONA.ID_PERSONA AS id,
         PERSONA.NOMBRE_PERSONA AS nombre, PERSONA.EDAD AS edad, PERSONA.SALARIO AS salario, TRANSACCION.FECHA, TRANSACCION.MONTO
  FROM bank_feed),
g AS (SELECT *, max(llegada) OVER (PARTITION BY id) AS ultima, max(llegada) OVER () - INTERVAL 365 DAY AS limite FROM f),
h AS (SELECT *, CASE WHEN id IS NULL THEN llegada ELSE ultima END >= limite AS activo FROM g)
SELECT RECIBIDO, ID_EMPRESA, NOMBRE_EMPRESA, CASE WHEN activo THEN id END, CASE WHEN activo THEN nombre END,
       CASE WHEN activo THEN edad END, CASE WHEN activo THEN salario END, FECHA, MONTO, CAST(llegada AS DATE)
FROM h"""
