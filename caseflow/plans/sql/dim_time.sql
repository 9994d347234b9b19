-- dim_time: expected result in DuckDB over the shared case chain.
SELECT sk_tempo, timezone('UTC', ingested_at) AS ingested_at, ano, mes, dia, dia_semana FROM dim_tempo
