-- conformed_star: names that differ only in case or accents merged, then the star's rules.
WITH spellings AS (
  SELECT 'type' AS kind, tipo_manifestacao AS spelling, count(*) AS cases FROM trusted WHERE tipo_manifestacao IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'agency', nome_orgao, count(*) FROM trusted WHERE nome_orgao IS NOT NULL GROUP BY 2
), merged AS (
  SELECT kind, spelling,
    first_value(spelling) OVER (PARTITION BY kind, lower(strip_accents(spelling)) ORDER BY cases DESC, spelling) AS name
  FROM spellings
), cases AS (
  SELECT r.* REPLACE (t.name AS tipo_manifestacao, o.name AS nome_orgao)
  FROM trusted AS r
  LEFT JOIN merged AS t ON t.kind = 'type' AND t.spelling = r.tipo_manifestacao
  LEFT JOIN merged AS o ON o.kind = 'agency' AND o.spelling = r.nome_orgao
), types AS (
  SELECT row_number() OVER (ORDER BY tipo_manifestacao NULLS FIRST) AS sk, tipo_manifestacao AS name FROM (SELECT DISTINCT tipo_manifestacao FROM cases)
), agencies AS (
  SELECT row_number() OVER (ORDER BY nome_orgao NULLS FIRST) AS sk, nome_orgao AS name FROM (SELECT DISTINCT nome_orgao FROM cases)
)
SELECT CAST(t.sk AS INTEGER) AS sk_tipo, CAST(o.sk AS INTEGER) AS sk_orgao, s.sk_safety, m.sk_tempo,
  r.assunto, 1 AS quantidade, r.tipo_manifestacao, r.nome_orgao
FROM cases AS r
LEFT JOIN types AS t ON r.tipo_manifestacao = t.name
LEFT JOIN agencies AS o ON r.nome_orgao = o.name
LEFT JOIN dim_safety AS s USING (prompt_safety_issues_clean, response_safety_issues_clean)
LEFT JOIN dim_tempo AS m ON TRY_CAST(r._ingested_at AS TIMESTAMPTZ) = m.ingested_at
