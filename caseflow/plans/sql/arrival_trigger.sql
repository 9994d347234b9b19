-- arrival_trigger: expected result in DuckDB over the shared case chain.
WITH records_flat AS (
  SELECT delivery_id, delivered_at, CAST(generate_subscripts(records, 1) AS INTEGER) AS position, unnest(records) AS r
  FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events)
), events_flat AS (
  SELECT delivery_id, position, delivered_at, r.event_name AS event_name, r.event_time AS event_time, r.bucket AS bucket,
    url_decode(replace(r.object_key, '+', ' ')) AS object_key, r.size_bytes AS size_bytes, r.sequencer AS sequencer
  FROM records_flat
)
SELECT bucket, object_key, sequencer, timezone('UTC', min(event_time)) AS first_event_time, timezone('UTC', min(delivered_at)) AS first_delivered_at
FROM events_flat WHERE starts_with(event_name, 'ObjectCreated:') AND ends_with(object_key, '.csv')
GROUP BY bucket, object_key, sequencer
