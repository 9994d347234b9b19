-- missing_arrival_events: expected result in DuckDB over the shared case chain.
WITH records_flat AS (
  SELECT delivery_id, delivered_at, CAST(generate_subscripts(records, 1) AS INTEGER) AS position, unnest(records) AS r
  FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events)
), events_flat AS (
  SELECT delivery_id, position, delivered_at, r.event_name AS event_name, r.event_time AS event_time, r.bucket AS bucket,
    url_decode(replace(r.object_key, '+', ' ')) AS object_key, r.size_bytes AS size_bytes, r.sequencer AS sequencer
  FROM records_flat
),
versions AS (SELECT bucket, object_key, count(*) AS versions FROM landing_files GROUP BY ALL),
notified AS (SELECT bucket, object_key, count(DISTINCT sequencer) AS notified FROM events_flat WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY ALL)
SELECT v.bucket, v.object_key, v.versions, coalesce(n.notified, 0) AS notified, v.versions - coalesce(n.notified, 0) AS missing
FROM versions v LEFT JOIN notified n ON v.bucket = n.bucket AND v.object_key = n.object_key
WHERE coalesce(n.notified, 0) < v.versions
