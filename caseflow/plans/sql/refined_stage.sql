-- refined_stage: expected result in DuckDB over the shared case chain.
SELECT sk_tipo, sk_orgao, sk_safety, CAST(1 AS INTEGER) AS sk_tempo, assunto, quantidade FROM fact
