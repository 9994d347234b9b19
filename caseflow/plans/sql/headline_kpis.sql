-- headline_kpis: expected result in DuckDB over the shared case chain.
SELECT count(*) AS total_cases, count(DISTINCT tipo_manifestacao) AS types, count(DISTINCT nome_orgao) AS agencies FROM d
