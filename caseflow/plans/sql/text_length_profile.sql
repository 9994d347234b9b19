-- text_length_profile: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao, count(*) AS rows,
  count(*) FILTER (WHERE prompt IS NULL) AS prompt_nulls, count(*) FILTER (WHERE completion IS NULL) AS completion_nulls,
  avg(length(prompt)) AS prompt_avg_chars, avg(length(completion)) AS completion_avg_chars,
  CAST(max(length(prompt)) AS INTEGER) AS prompt_max_chars, CAST(max(length(completion)) AS INTEGER) AS completion_max_chars
FROM trusted GROUP BY tipo_manifestacao
