-- arrival_bursts: expected result in DuckDB over the same tables.
WITH named AS (
  SELECT delivery_id, delivered_at, r.bucket AS bucket, url_decode(replace(r.object_key, '+', ' ')) AS object_key
  FROM (SELECT delivery_id, delivered_at, unnest(records) AS r FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events))
  WHERE starts_with(r.event_name, 'ObjectCreated:') AND ends_with(url_decode(replace(r.object_key, '+', ' ')), '.csv')
), gaps AS (
  SELECT *, coalesce(delivered_at - lag(delivered_at) OVER (ORDER BY delivered_at) >= INTERVAL 1 HOUR, true) AS opens FROM named
), numbered AS (
  SELECT *, sum(opens::INT) OVER (ORDER BY delivered_at) AS burst FROM gaps
)
SELECT timezone('UTC', min(delivered_at)) AS burst_start, timezone('UTC', max(delivered_at)) AS burst_end,
  count(DISTINCT delivery_id) AS deliveries, count(DISTINCT (bucket, object_key)) AS files
FROM numbered GROUP BY burst
