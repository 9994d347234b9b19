-- type_options: expected result in DuckDB over the shared case chain.
SELECT 0 AS position, 'Todos' AS option
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY tipo_manifestacao) AS INTEGER), tipo_manifestacao
FROM (SELECT DISTINCT tipo_manifestacao FROM d WHERE tipo_manifestacao IS NOT NULL)
