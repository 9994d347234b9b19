-- share_by_type: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao AS tipo, count(*) AS quantidade, 100.0 * count(*) / sum(count(*)) OVER () AS percent FROM d WHERE tipo_manifestacao IS NOT NULL GROUP BY tipo_manifestacao
