-- dim_type: expected result in DuckDB over the shared case chain.
SELECT sk_tipo, tipo_manifestacao FROM dim_tipo
