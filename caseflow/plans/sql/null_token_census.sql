-- null_token_census: expected result in DuckDB over the shared case chain.
SELECT 'enhanced_prompt' AS column_name, CASE WHEN enhanced_prompt IS NULL THEN '<null>' ELSE enhanced_prompt END AS token, count(*) AS rows FROM landing_text WHERE enhanced_prompt IS NULL OR enhanced_prompt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'enhanced_completion' AS column_name, CASE WHEN enhanced_completion IS NULL THEN '<null>' ELSE enhanced_completion END AS token, count(*) AS rows FROM landing_text WHERE enhanced_completion IS NULL OR enhanced_completion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'assunto' AS column_name, CASE WHEN assunto IS NULL THEN '<null>' ELSE assunto END AS token, count(*) AS rows FROM landing_text WHERE assunto IS NULL OR assunto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'completion' AS column_name, CASE WHEN completion IS NULL THEN '<null>' ELSE completion END AS token, count(*) AS rows FROM landing_text WHERE completion IS NULL OR completion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'nome_orgao' AS column_name, CASE WHEN nome_orgao IS NULL THEN '<null>' ELSE nome_orgao END AS token, count(*) AS rows FROM landing_text WHERE nome_orgao IS NULL OR nome_orgao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'prompt' AS column_name, CASE WHEN prompt IS NULL THEN '<null>' ELSE prompt END AS token, count(*) AS rows FROM landing_text WHERE prompt IS NULL OR prompt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'tipo_manifestacao' AS column_name, CASE WHEN tipo_manifestacao IS NULL THEN '<null>' ELSE tipo_manifestacao END AS token, count(*) AS rows FROM landing_text WHERE tipo_manifestacao IS NULL OR tipo_manifestacao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'prompt_safety_issues' AS column_name, CASE WHEN prompt_safety_issues IS NULL THEN '<null>' ELSE prompt_safety_issues END AS token, count(*) AS rows FROM landing_text WHERE prompt_safety_issues IS NULL OR prompt_safety_issues IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
UNION ALL
SELECT 'response_safety_issues' AS column_name, CASE WHEN response_safety_issues IS NULL THEN '<null>' ELSE response_safety_issues END AS token, count(*) AS rows FROM landing_text WHERE response_safety_issues IS NULL OR response_safety_issues IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 2
