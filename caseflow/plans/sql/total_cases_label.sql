-- total_cases_label: expected result in DuckDB over the shared case chain.
SELECT count(*) AS total_cases, replace(format('{:,}', count(*)), ',', '.') AS label FROM d
