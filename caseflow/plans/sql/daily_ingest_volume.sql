-- daily_ingest_volume: expected result in DuckDB over the shared case chain.
SELECT load_date, count(DISTINCT landing_file) AS files, count(*) AS cases,
  count(DISTINCT CASE WHEN pd < load_date THEN landing_file END) AS late_files
FROM (SELECT landing_file, CAST(timezone('UTC', landed_at) AS DATE) AS load_date, list_filter(list_transform(regexp_extract_all(landing_file, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), lambda x: CAST(TRY_STRPTIME(x, '%Y/%m/%d') AS DATE)), lambda x: x IS NOT NULL)[1] AS pd FROM upserted)
GROUP BY load_date
