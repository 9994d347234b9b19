-- top_subjects: expected result in DuckDB over the shared case chain.
SELECT assunto, cases, rank FROM (
  SELECT assunto, count(*) AS cases, CAST(row_number() OVER (ORDER BY count(*) DESC, assunto NULLS FIRST) AS INTEGER) AS rank FROM d WHERE assunto IS NOT NULL AND assunto <> '' GROUP BY assunto
) WHERE rank <= 20
