-- trusted_stage: expected result in DuckDB over the shared case chain.
SELECT enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, '2026-07-01T00:00:00.000000+00:00' AS _ingested_at, _source_file, prompt_safety_issues_clean, response_safety_issues_clean, _transformed_at FROM trusted
