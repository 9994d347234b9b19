-- cases_by_load_month: expected result in DuckDB over the shared case chain.
SELECT ano, mes, count(*) AS cases, count(DISTINCT nome_orgao) AS agencies, count(DISTINCT tipo_manifestacao) AS types FROM d JOIN dim_tempo USING (sk_tempo) GROUP BY ano, mes
