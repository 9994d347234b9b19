-- catalog_sql: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao, count(*) AS cases FROM fact JOIN dim_tipo USING (sk_tipo) GROUP BY tipo_manifestacao
