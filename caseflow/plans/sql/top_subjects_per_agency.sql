-- top_subjects_per_agency: expected result in DuckDB over the shared case chain.
SELECT nome_orgao, rank, assunto, cases FROM (
  SELECT nome_orgao, assunto, count(*) AS cases, CAST(row_number() OVER (PARTITION BY nome_orgao ORDER BY count(*) DESC, assunto NULLS FIRST) AS INTEGER) AS rank
  FROM d WHERE nome_orgao IS NOT NULL AND assunto IS NOT NULL AND assunto <> '' GROUP BY nome_orgao, assunto
) WHERE rank <= 3
