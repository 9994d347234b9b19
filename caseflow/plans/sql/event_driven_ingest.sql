-- event_driven_ingest: the raw rows of the versions that notifications found.
SELECT landing_file, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues, _ingested_at, _source_file, prompt_safety_issues_clean, response_safety_issues_clean FROM upserted
