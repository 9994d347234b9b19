-- late_files: expected result in DuckDB over the shared case chain.
SELECT bucket, object_key, timezone('UTC', landed_at) AS landed_at, path_date, CAST(date_diff('day', path_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM (SELECT bucket, object_key, landed_at, list_filter(list_transform(regexp_extract_all(object_key, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), lambda x: CAST(TRY_STRPTIME(x, '%Y/%m/%d') AS DATE)), lambda x: x IS NOT NULL)[1] AS path_date FROM landing_files)
WHERE path_date IS NOT NULL AND CAST(timezone('UTC', landed_at) AS DATE) > path_date
