-- approx_top_agencies: expected result in DuckDB over the shared case chain.
SELECT nome_orgao, count(*) AS cases_estimate FROM trusted WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
HAVING count(*) >= 0.01 * (SELECT count(*) FROM trusted WHERE nome_orgao IS NOT NULL)
