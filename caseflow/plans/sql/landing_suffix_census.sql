-- landing_suffix_census: expected result in DuckDB over the shared case chain.
SELECT suffix, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, suffix = 'csv' AS fires_ingest FROM (
  SELECT CASE WHEN position('.' IN regexp_extract(object_key, '[^/]*$')) = 0 THEN '' ELSE regexp_extract(regexp_extract(object_key, '[^/]*$'), '[^.]*$') END AS suffix, size_bytes
  FROM landing_files) GROUP BY suffix
