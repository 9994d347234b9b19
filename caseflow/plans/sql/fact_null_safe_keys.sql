-- fact_null_safe_keys: expected result in DuckDB over the shared case chain.
SELECT t.sk_tipo, o.sk_orgao, s.sk_safety, m.sk_tempo, r.assunto, 1 AS quantidade
FROM trusted AS r
LEFT JOIN dim_tipo AS t ON r.tipo_manifestacao IS NOT DISTINCT FROM t.tipo_manifestacao
LEFT JOIN dim_orgao AS o ON r.nome_orgao IS NOT DISTINCT FROM o.nome_orgao
LEFT JOIN dim_safety AS s ON r.prompt_safety_issues_clean = s.prompt_safety_issues_clean
  AND r.response_safety_issues_clean = s.response_safety_issues_clean
LEFT JOIN dim_tempo AS m ON TRY_CAST(r._ingested_at AS TIMESTAMPTZ) = m.ingested_at
