-- top_agencies: expected result in DuckDB over the shared case chain.
SELECT orgao, quantidade, rank FROM (
  SELECT nome_orgao AS orgao, count(*) AS quantidade, CAST(row_number() OVER (ORDER BY count(*) DESC, nome_orgao NULLS FIRST) AS INTEGER) AS rank
  FROM d WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
) WHERE rank <= 10
