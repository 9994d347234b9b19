-- cases_by_weekday: expected result in DuckDB over the shared case chain.
SELECT dia_semana, tipo_manifestacao, count(*) AS cases FROM d JOIN dim_tempo USING (sk_tempo) GROUP BY dia_semana, tipo_manifestacao
