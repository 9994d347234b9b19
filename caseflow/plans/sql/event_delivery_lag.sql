-- event_delivery_lag: expected result in DuckDB over the shared case chain.
SELECT delivery_id, CAST(len(records) AS INTEGER) AS records,
  timezone('UTC', list_min(list_transform(records, lambda r: r.event_time))) AS first_event_time,
  timezone('UTC', list_max(list_transform(records, lambda r: r.event_time))) AS last_event_time,
  (epoch_us(delivered_at) - epoch_us(list_max(list_transform(records, lambda r: r.event_time)))) / 1000000.0 AS lag_seconds
FROM (SELECT DISTINCT ON (delivery_id) * FROM arrival_events) WHERE len(records) > 0
