-- raw_quality_report: expected result in DuckDB over the shared case chain.
SELECT 'timestamp' AS section, '' AS item, '2026-07-01T00:00:00.000000+00:00' AS value, 1 AS rank
UNION ALL
SELECT 'total_rows', '', CAST(count(*) AS VARCHAR), 1 FROM raw_rows
UNION ALL
SELECT 'total_columns', '', '13', 1
UNION ALL
SELECT 'columns', 'enhanced_prompt', '1', 1
UNION ALL
SELECT 'null_counts', 'enhanced_prompt', CAST(count(*) FILTER (WHERE enhanced_prompt IS NULL) AS VARCHAR), 1 FROM raw_rows
UNION ALL
SELECT 'columns', 'enhanced_completion', '2', 2
UNION ALL
SELECT 'null_counts', 'enhanced_completion', CAST(count(*) FILTER (WHERE enhanced_completion IS NULL) AS VARCHAR), 2 FROM raw_rows
UNION ALL
SELECT 'columns', 'assunto', '3', 3
UNION ALL
SELECT 'null_counts', 'assunto', CAST(count(*) FILTER (WHERE assunto IS NULL) AS VARCHAR), 3 FROM raw_rows
UNION ALL
SELECT 'columns', 'completion', '4', 4
UNION ALL
SELECT 'null_counts', 'completion', CAST(count(*) FILTER (WHERE completion IS NULL) AS VARCHAR), 4 FROM raw_rows
UNION ALL
SELECT 'columns', 'nome_orgao', '5', 5
UNION ALL
SELECT 'null_counts', 'nome_orgao', CAST(count(*) FILTER (WHERE nome_orgao IS NULL) AS VARCHAR), 5 FROM raw_rows
UNION ALL
SELECT 'columns', 'prompt', '6', 6
UNION ALL
SELECT 'null_counts', 'prompt', CAST(count(*) FILTER (WHERE prompt IS NULL) AS VARCHAR), 6 FROM raw_rows
UNION ALL
SELECT 'columns', 'tipo_manifestacao', '7', 7
UNION ALL
SELECT 'null_counts', 'tipo_manifestacao', CAST(count(*) FILTER (WHERE tipo_manifestacao IS NULL) AS VARCHAR), 7 FROM raw_rows
UNION ALL
SELECT 'columns', 'prompt_safety_issues', '8', 8
UNION ALL
SELECT 'null_counts', 'prompt_safety_issues', CAST(count(*) FILTER (WHERE prompt_safety_issues IS NULL) AS VARCHAR), 8 FROM raw_rows
UNION ALL
SELECT 'columns', 'response_safety_issues', '9', 9
UNION ALL
SELECT 'null_counts', 'response_safety_issues', CAST(count(*) FILTER (WHERE response_safety_issues IS NULL) AS VARCHAR), 9 FROM raw_rows
UNION ALL
SELECT 'columns', '_ingested_at', '10', 10
UNION ALL
SELECT 'null_counts', '_ingested_at', CAST(count(*) FILTER (WHERE _ingested_at IS NULL) AS VARCHAR), 10 FROM raw_rows
UNION ALL
SELECT 'columns', '_source_file', '11', 11
UNION ALL
SELECT 'null_counts', '_source_file', CAST(count(*) FILTER (WHERE _source_file IS NULL) AS VARCHAR), 11 FROM raw_rows
UNION ALL
SELECT 'columns', 'prompt_safety_issues_clean', '12', 12
UNION ALL
SELECT 'null_counts', 'prompt_safety_issues_clean', CAST(count(*) FILTER (WHERE prompt_safety_issues_clean IS NULL) AS VARCHAR), 12 FROM raw_rows
UNION ALL
SELECT 'columns', 'response_safety_issues_clean', '13', 13
UNION ALL
SELECT 'null_counts', 'response_safety_issues_clean', CAST(count(*) FILTER (WHERE response_safety_issues_clean IS NULL) AS VARCHAR), 13 FROM raw_rows
UNION ALL
SELECT 'tipo_manifestacao_dist', item, CAST(n AS VARCHAR), CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) FROM (SELECT coalesce(tipo_manifestacao, 'nan') AS item, count(*) AS n FROM raw_rows GROUP BY coalesce(tipo_manifestacao, 'nan'))
UNION ALL
SELECT 'safety_prompt_dist', item, CAST(n AS VARCHAR), CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) FROM (SELECT coalesce(prompt_safety_issues_clean, 'nan') AS item, count(*) AS n FROM raw_rows GROUP BY coalesce(prompt_safety_issues_clean, 'nan'))
