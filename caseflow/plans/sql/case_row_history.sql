-- case_row_history: unbroken stretches of a file's versions that hold the same row and copy.
WITH versions AS (
  SELECT landing_file, landed_at, row_number() OVER (PARTITION BY landing_file ORDER BY landed_at) AS version
  FROM (SELECT DISTINCT landing_file, landed_at FROM landing)
), copies AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY landing_file, landed_at, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues) AS INTEGER) AS copy
  FROM landing
), placed AS (
  SELECT copies.*, version, version - row_number() OVER (PARTITION BY landing_file, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues, copy ORDER BY version) AS stretch
  FROM copies JOIN versions USING (landing_file, landed_at)
), stretches AS (
  SELECT landing_file, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues, copy, min(landed_at) AS valid_from, max(version) AS last
  FROM placed GROUP BY landing_file, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues, copy, stretch
)
SELECT s.* EXCLUDE (last), v.landed_at AS valid_to
FROM stretches AS s LEFT JOIN versions AS v ON v.landing_file = s.landing_file AND v.version = s.last + 1
