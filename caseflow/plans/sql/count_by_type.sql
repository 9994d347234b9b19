-- count_by_type: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao AS tipo, count(*) AS quantidade, CAST(row_number() OVER (ORDER BY count(*) DESC, tipo_manifestacao NULLS FIRST) AS INTEGER) AS rank FROM d WHERE tipo_manifestacao IS NOT NULL GROUP BY tipo_manifestacao
