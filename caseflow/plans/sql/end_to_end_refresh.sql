-- end_to_end_refresh: expected result in DuckDB over the shared case chain.
SELECT 'dim_tipo' AS table_name, count(*) AS row_count FROM dim_tipo
UNION ALL SELECT 'dim_orgao', count(*) FROM dim_orgao
UNION ALL SELECT 'dim_safety', count(*) FROM dim_safety
UNION ALL SELECT 'dim_tempo', CAST(1 AS BIGINT)
UNION ALL SELECT 'fato_manifestacoes', count(*) FROM fact
