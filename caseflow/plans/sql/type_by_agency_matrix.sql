-- type_by_agency_matrix: expected result in DuckDB over the shared case chain.
SELECT nome_orgao, tipo_manifestacao, count(*) AS cases, CAST(sum(count(*)) OVER (PARTITION BY nome_orgao) AS BIGINT) AS agency_cases,
  count(*) / sum(count(*)) OVER (PARTITION BY nome_orgao) AS share
FROM d WHERE nome_orgao IS NOT NULL AND tipo_manifestacao IS NOT NULL GROUP BY nome_orgao, tipo_manifestacao
