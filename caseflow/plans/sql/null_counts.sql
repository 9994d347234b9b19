-- null_counts: expected result in DuckDB over the shared case chain.
SELECT 'enhanced_prompt' AS column_name, 1 AS position, count(*) FILTER (WHERE enhanced_prompt IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'enhanced_completion' AS column_name, 2 AS position, count(*) FILTER (WHERE enhanced_completion IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'assunto' AS column_name, 3 AS position, count(*) FILTER (WHERE assunto IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'completion' AS column_name, 4 AS position, count(*) FILTER (WHERE completion IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'nome_orgao' AS column_name, 5 AS position, count(*) FILTER (WHERE nome_orgao IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'prompt' AS column_name, 6 AS position, count(*) FILTER (WHERE prompt IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'tipo_manifestacao' AS column_name, 7 AS position, count(*) FILTER (WHERE tipo_manifestacao IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'prompt_safety_issues' AS column_name, 8 AS position, count(*) FILTER (WHERE prompt_safety_issues IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'response_safety_issues' AS column_name, 9 AS position, count(*) FILTER (WHERE response_safety_issues IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT '_ingested_at' AS column_name, 10 AS position, count(*) FILTER (WHERE _ingested_at IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT '_source_file' AS column_name, 11 AS position, count(*) FILTER (WHERE _source_file IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'prompt_safety_issues_clean' AS column_name, 12 AS position, count(*) FILTER (WHERE prompt_safety_issues_clean IS NULL) AS nulls FROM raw_rows
UNION ALL
SELECT 'response_safety_issues_clean' AS column_name, 13 AS position, count(*) FILTER (WHERE response_safety_issues_clean IS NULL) AS nulls FROM raw_rows
