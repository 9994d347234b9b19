-- type_variants: expected result in DuckDB over the shared case chain.
SELECT raw_value, upper(substr(n, 1, 1)) || lower(substr(n, 2)) AS clean_value, rows FROM (
  SELECT tipo_manifestacao AS raw_value, trim(regexp_replace(tipo_manifestacao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS n, count(*) AS rows
  FROM raw_rows GROUP BY tipo_manifestacao)
