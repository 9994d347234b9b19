-- stream_arrival_dedup: one row per record of each distinct delivery, keys decoded.
WITH records_flat AS (
  SELECT delivery_id, delivered_at, CAST(generate_subscripts(records, 1) AS INTEGER) AS position, unnest(records) AS r
  FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events)
)
SELECT delivery_id, position, timezone('UTC', delivered_at) AS delivered_at, r.event_name AS event_name, timezone('UTC', r.event_time) AS event_time, r.bucket AS bucket,
  url_decode(replace(r.object_key, '+', ' ')) AS object_key, r.size_bytes AS size_bytes, r.sequencer AS sequencer
FROM records_flat
