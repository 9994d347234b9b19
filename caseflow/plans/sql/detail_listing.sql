-- detail_listing: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao, nome_orgao, assunto, quantidade FROM d
