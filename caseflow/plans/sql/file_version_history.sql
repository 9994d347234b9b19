-- file_version_history: expected result in DuckDB over the shared case chain.
SELECT bucket, object_key, count(*) AS versions, timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at,
  arg_max(size_bytes, landed_at) AS latest_size_bytes, arg_max(etag, landed_at) AS latest_etag
FROM landing_files GROUP BY bucket, object_key
