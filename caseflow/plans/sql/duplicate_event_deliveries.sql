-- duplicate_event_deliveries: expected result in DuckDB over the shared case chain.
SELECT delivery_id, count(*) AS copies, timezone('UTC', min(delivered_at)) AS delivered_at FROM arrival_events GROUP BY delivery_id HAVING count(*) > 1
