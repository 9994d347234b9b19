-- Shared case chain for DuckDB, as common table expressions.
-- landing_text: rows of the latest version of every '.csv' landing file, as landed.
landing_text AS (
  SELECT s.*
  FROM case_submissions AS s
  JOIN (
    SELECT landing_file, max(landed_at) AS landed_at
    FROM case_submissions
    WHERE ends_with(landing_file, '.csv')
    GROUP BY landing_file
  ) AS v ON s.landing_file = v.landing_file AND s.landed_at = v.landed_at
),
-- landing: the same rows with CSV null tokens turned into null.
landing AS (
  SELECT s.landing_file, s.landed_at,
    CASE WHEN s.enhanced_prompt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.enhanced_prompt END AS enhanced_prompt,
    CASE WHEN s.enhanced_completion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.enhanced_completion END AS enhanced_completion,
    CASE WHEN s.assunto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.assunto END AS assunto,
    CASE WHEN s.completion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.completion END AS completion,
    CASE WHEN s.nome_orgao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.nome_orgao END AS nome_orgao,
    CASE WHEN s.prompt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.prompt END AS prompt,
    CASE WHEN s.tipo_manifestacao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.tipo_manifestacao END AS tipo_manifestacao,
    CASE WHEN s.prompt_safety_issues IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.prompt_safety_issues END AS prompt_safety_issues,
    CASE WHEN s.response_safety_issues IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE s.response_safety_issues END AS response_safety_issues
  FROM landing_text AS s
),
-- raw_rows: the raw layer stamped with the run instant.
raw_rows AS (
  SELECT enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues,
    '2026-07-01T00:00:00.000000+00:00' AS _ingested_at,
    regexp_extract(landing_file, '[^/]*$') AS _source_file,
    CASE WHEN prompt_safety_issues IS NULL THEN 'none' WHEN regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') IN ('', '[]', 'nan') THEN 'none' WHEN regexp_replace(translate(regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') = '' THEN 'none' ELSE regexp_replace(translate(regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') END AS prompt_safety_issues_clean,
    CASE WHEN response_safety_issues IS NULL THEN 'none' WHEN regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') IN ('', '[]', 'nan') THEN 'none' WHEN regexp_replace(translate(regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') = '' THEN 'none' ELSE regexp_replace(translate(regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') END AS response_safety_issues_clean
  FROM landing
),
-- upserted: the raw layer stamped with each file version's landing instant.
upserted AS (
  SELECT landing_file, landed_at, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao, prompt_safety_issues, response_safety_issues,
    strftime(timezone('UTC', landed_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS _ingested_at,
    regexp_extract(landing_file, '[^/]*$') AS _source_file,
    CASE WHEN prompt_safety_issues IS NULL THEN 'none' WHEN regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') IN ('', '[]', 'nan') THEN 'none' WHEN regexp_replace(translate(regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') = '' THEN 'none' ELSE regexp_replace(translate(regexp_replace(prompt_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') END AS prompt_safety_issues_clean,
    CASE WHEN response_safety_issues IS NULL THEN 'none' WHEN regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') IN ('', '[]', 'nan') THEN 'none' WHEN regexp_replace(translate(regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') = '' THEN 'none' ELSE regexp_replace(translate(regexp_replace(response_safety_issues, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '[]"''', ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') END AS response_safety_issues_clean
  FROM landing
),
-- trusted: cleaned subject, agency and type.
trusted AS (
  SELECT enhanced_prompt, enhanced_completion,
    trim(regexp_replace(assunto, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS assunto,
    completion,
    trim(regexp_replace(nome_orgao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS nome_orgao,
    prompt,
    upper(substr(trim(regexp_replace(tipo_manifestacao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')), 1, 1)) || lower(substr(trim(regexp_replace(tipo_manifestacao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')), 2)) AS tipo_manifestacao,
    _ingested_at, _source_file, prompt_safety_issues_clean, response_safety_issues_clean,
    '2026-07-01T00:10:00.000000+00:00' AS _transformed_at
  FROM upserted
),
dim_tipo AS (
  SELECT CAST(row_number() OVER (ORDER BY tipo_manifestacao NULLS FIRST) AS INTEGER) AS sk_tipo, tipo_manifestacao
  FROM (SELECT DISTINCT tipo_manifestacao FROM trusted)
),
dim_orgao AS (
  SELECT CAST(row_number() OVER (ORDER BY nome_orgao NULLS FIRST) AS INTEGER) AS sk_orgao, nome_orgao
  FROM (SELECT DISTINCT nome_orgao FROM trusted)
),
dim_safety AS (
  SELECT CAST(row_number() OVER (ORDER BY prompt_safety_issues_clean, response_safety_issues_clean) AS INTEGER) AS sk_safety,
    prompt_safety_issues_clean, response_safety_issues_clean
  FROM (SELECT DISTINCT prompt_safety_issues_clean, response_safety_issues_clean FROM trusted)
),
dim_tempo AS (
  SELECT CAST(row_number() OVER (ORDER BY ingested_at NULLS FIRST) AS INTEGER) AS sk_tempo, ingested_at,
    CAST(year(timezone('UTC', ingested_at)) AS INTEGER) AS ano,
    CAST(month(timezone('UTC', ingested_at)) AS INTEGER) AS mes,
    CAST(day(timezone('UTC', ingested_at)) AS INTEGER) AS dia,
    CAST(dayofweek(timezone('UTC', ingested_at)) + 1 AS INTEGER) AS dia_semana
  FROM (SELECT DISTINCT TRY_CAST(_ingested_at AS TIMESTAMPTZ) AS ingested_at FROM trusted)
),
fact AS (
  SELECT t.sk_tipo, o.sk_orgao, s.sk_safety, m.sk_tempo, r.assunto, 1 AS quantidade
  FROM trusted AS r
  LEFT JOIN dim_tipo AS t ON r.tipo_manifestacao = t.tipo_manifestacao
  LEFT JOIN dim_orgao AS o ON r.nome_orgao = o.nome_orgao
  LEFT JOIN dim_safety AS s ON r.prompt_safety_issues_clean = s.prompt_safety_issues_clean
    AND r.response_safety_issues_clean = s.response_safety_issues_clean
  LEFT JOIN dim_tempo AS m ON TRY_CAST(r._ingested_at AS TIMESTAMPTZ) = m.ingested_at
),
d AS (
  SELECT f.sk_tipo, f.sk_orgao, f.sk_safety, f.sk_tempo, f.assunto, f.quantidade, t.tipo_manifestacao, o.nome_orgao
  FROM fact AS f
  LEFT JOIN dim_tipo AS t ON f.sk_tipo = t.sk_tipo
  LEFT JOIN dim_orgao AS o ON f.sk_orgao = o.sk_orgao
)
