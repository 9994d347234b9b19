-- top10_agency_concentration: expected result in DuckDB over the shared case chain.
WITH c AS (SELECT nome_orgao, count(*) AS n FROM d WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, nome_orgao) AS rk FROM c)
SELECT count(*) AS agencies, CAST(coalesce(sum(n), 0) AS BIGINT) AS cases,
  100.0 * sum(n) FILTER (WHERE rk = 1) / sum(n) AS top1_percent, 100.0 * sum(n) FILTER (WHERE rk <= 10) / sum(n) AS top10_percent FROM r
