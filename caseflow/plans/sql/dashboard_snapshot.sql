-- dashboard_snapshot: expected result in DuckDB over the shared case chain.
WITH tc AS (SELECT tipo_manifestacao AS item, count(*) AS n FROM d WHERE tipo_manifestacao IS NOT NULL GROUP BY 1),
ag AS (
  SELECT 'Todos' AS filter, nome_orgao AS item, count(*) AS n FROM d WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
  UNION ALL
  SELECT tipo_manifestacao, nome_orgao, count(*) FROM d WHERE nome_orgao IS NOT NULL AND tipo_manifestacao IS NOT NULL GROUP BY ALL
)
SELECT 'kpi' AS section, '' AS filter, 'total_cases' AS item, CAST(count(*) AS DOUBLE) AS value, 1 AS rank FROM d
UNION ALL SELECT 'kpi', '', 'types', CAST(count(DISTINCT tipo_manifestacao) AS DOUBLE), 1 FROM d
UNION ALL SELECT 'kpi', '', 'agencies', CAST(count(DISTINCT nome_orgao) AS DOUBLE), 1 FROM d
UNION ALL SELECT 'type_count', '', item, CAST(n AS DOUBLE), CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) FROM tc
UNION ALL SELECT 'type_share', '', item, 100.0 * n / sum(n) OVER (), CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) FROM tc
UNION ALL SELECT 'top_agency', filter, item, CAST(n AS DOUBLE), rk FROM (
  SELECT filter, item, n, CAST(row_number() OVER (PARTITION BY filter ORDER BY n DESC, item) AS INTEGER) AS rk FROM ag) WHERE rk <= 10
