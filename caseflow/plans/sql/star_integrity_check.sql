-- star_integrity_check: expected result in DuckDB over the shared case chain.
SELECT 'dim_tipo' AS table_name, count(*) AS members, CAST(min(sk_tipo) AS INTEGER) AS min_key, CAST(max(sk_tipo) AS INTEGER) AS max_key,
  count(*) FILTER (WHERE sk_tipo NOT IN (SELECT sk_tipo FROM fact WHERE sk_tipo IS NOT NULL)) AS unreferenced_members,
  (SELECT count(*) FROM fact WHERE sk_tipo IS NULL) AS null_fact_keys
FROM dim_tipo
UNION ALL
SELECT 'dim_orgao' AS table_name, count(*) AS members, CAST(min(sk_orgao) AS INTEGER) AS min_key, CAST(max(sk_orgao) AS INTEGER) AS max_key,
  count(*) FILTER (WHERE sk_orgao NOT IN (SELECT sk_orgao FROM fact WHERE sk_orgao IS NOT NULL)) AS unreferenced_members,
  (SELECT count(*) FROM fact WHERE sk_orgao IS NULL) AS null_fact_keys
FROM dim_orgao
UNION ALL
SELECT 'dim_safety' AS table_name, count(*) AS members, CAST(min(sk_safety) AS INTEGER) AS min_key, CAST(max(sk_safety) AS INTEGER) AS max_key,
  count(*) FILTER (WHERE sk_safety NOT IN (SELECT sk_safety FROM fact WHERE sk_safety IS NOT NULL)) AS unreferenced_members,
  (SELECT count(*) FROM fact WHERE sk_safety IS NULL) AS null_fact_keys
FROM dim_safety
UNION ALL
SELECT 'dim_tempo' AS table_name, count(*) AS members, CAST(min(sk_tempo) AS INTEGER) AS min_key, CAST(max(sk_tempo) AS INTEGER) AS max_key,
  count(*) FILTER (WHERE sk_tempo NOT IN (SELECT sk_tempo FROM fact WHERE sk_tempo IS NOT NULL)) AS unreferenced_members,
  (SELECT count(*) FROM fact WHERE sk_tempo IS NULL) AS null_fact_keys
FROM dim_tempo
