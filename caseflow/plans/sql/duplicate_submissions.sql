-- duplicate_submissions: expected result in DuckDB over the shared case chain.
SELECT enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues,
  count(*) AS copies, count(DISTINCT landing_file) AS files
FROM upserted
GROUP BY ALL HAVING count(*) >= 2
