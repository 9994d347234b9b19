-- table_shape: expected result in DuckDB over the shared case chain.
SELECT count(*) AS total_rows, 13 AS total_columns, ['enhanced_prompt', 'enhanced_completion', 'assunto', 'completion', 'nome_orgao', 'prompt', 'tipo_manifestacao', 'prompt_safety_issues', 'response_safety_issues', '_ingested_at', '_source_file', 'prompt_safety_issues_clean', 'response_safety_issues_clean'] AS columns FROM raw_rows
