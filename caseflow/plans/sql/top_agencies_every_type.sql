-- top_agencies_every_type: expected result in DuckDB over the shared case chain.
SELECT tipo, orgao, quantidade, rank FROM (
  SELECT tipo_manifestacao AS tipo, nome_orgao AS orgao, count(*) AS quantidade,
    CAST(row_number() OVER (PARTITION BY tipo_manifestacao ORDER BY count(*) DESC, nome_orgao NULLS FIRST) AS INTEGER) AS rank
  FROM d WHERE nome_orgao IS NOT NULL AND tipo_manifestacao IS NOT NULL
  GROUP BY tipo_manifestacao, nome_orgao
) WHERE rank <= 10
