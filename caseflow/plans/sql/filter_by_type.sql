-- filter_by_type: expected result in DuckDB over the shared case chain.
SELECT sk_tipo, sk_orgao, sk_safety, sk_tempo, assunto, quantidade, tipo_manifestacao, nome_orgao FROM d WHERE tipo_manifestacao = 'Denúncia'
