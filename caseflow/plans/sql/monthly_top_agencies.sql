-- monthly_top_agencies: expected result in DuckDB over the shared case chain.
SELECT ano, mes, rank, nome_orgao, cases FROM (
  SELECT ano, mes, nome_orgao, count(*) AS cases, CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY count(*) DESC, nome_orgao NULLS FIRST) AS INTEGER) AS rank
  FROM d JOIN dim_tempo USING (sk_tempo) WHERE nome_orgao IS NOT NULL GROUP BY ano, mes, nome_orgao
) WHERE rank <= 5
