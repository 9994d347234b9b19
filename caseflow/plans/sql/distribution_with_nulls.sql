-- distribution_with_nulls: expected result in DuckDB over the shared case chain.
SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value NULLS FIRST) AS INTEGER) AS rank FROM (
  SELECT 'tipo_manifestacao' AS column_name, tipo_manifestacao AS value, count(*) AS rows FROM raw_rows GROUP BY tipo_manifestacao
  UNION ALL
  SELECT 'prompt_safety_issues_clean', prompt_safety_issues_clean, count(*) FROM raw_rows GROUP BY prompt_safety_issues_clean
)
