-- ingest_reconciliation: expected result in DuckDB over the shared case chain.
WITH records_flat AS (
  SELECT delivery_id, delivered_at, CAST(generate_subscripts(records, 1) AS INTEGER) AS position, unnest(records) AS r
  FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events)
), events_flat AS (
  SELECT delivery_id, position, delivered_at, r.event_name AS event_name, r.event_time AS event_time, r.bucket AS bucket,
    url_decode(replace(r.object_key, '+', ' ')) AS object_key, r.size_bytes AS size_bytes, r.sequencer AS sequencer
  FROM records_flat
),
loaded AS (SELECT landing_file AS object_key, landed_at, count(*) AS rows_loaded FROM case_submissions GROUP BY ALL),
held AS (SELECT DISTINCT object_key, landed_at FROM landing_blobs),
seen AS (SELECT DISTINCT bucket, object_key FROM events_flat WHERE starts_with(event_name, 'ObjectCreated:')),
base AS (
  SELECT f.bucket, f.object_key, f.landed_at, coalesce(l.rows_loaded, 0) AS rows_loaded,
    h.object_key IS NOT NULL AS in_blobs, s.object_key IS NOT NULL AS notified
  FROM landing_files f
  LEFT JOIN loaded l ON f.object_key = l.object_key AND f.landed_at = l.landed_at
  LEFT JOIN held h ON f.object_key = h.object_key AND f.landed_at = h.landed_at
  LEFT JOIN seen s ON f.bucket = s.bucket AND f.object_key = s.object_key
  WHERE ends_with(f.object_key, '.csv')
)
SELECT bucket, object_key, timezone('UTC', landed_at) AS landed_at, rows_loaded, in_blobs, notified, CASE WHEN rows_loaded > 0 THEN 'parsed' WHEN in_blobs THEN 'raw' ELSE 'missing' END AS status FROM base
