-- top_terms_by_type: expected result in DuckDB over the shared case chain.
SELECT tipo_manifestacao, rank, term, occurrences FROM (
  SELECT tipo_manifestacao, term, count(*) AS occurrences, CAST(row_number() OVER (PARTITION BY tipo_manifestacao ORDER BY count(*) DESC, term NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT tipo_manifestacao, unnest(regexp_split_to_array(lower(prompt), '[^\p{L}\p{M}]+')) AS term
        FROM trusted WHERE tipo_manifestacao IS NOT NULL AND prompt IS NOT NULL)
  WHERE length(term) >= 4 GROUP BY tipo_manifestacao, term
) WHERE rank <= 20
