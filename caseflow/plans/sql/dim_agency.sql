-- dim_agency: expected result in DuckDB over the shared case chain.
SELECT sk_orgao, nome_orgao FROM dim_orgao
