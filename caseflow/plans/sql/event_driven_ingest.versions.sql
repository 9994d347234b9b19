-- The version of each announced file that its latest delivery found.
SELECT s.landing_file, max(s.landed_at) AS landed_at
FROM case_submissions AS s
JOIN (
  SELECT url_decode(replace(r.object_key, '+', ' ')) AS landing_file, max(delivered_at) AS delivered_at
  FROM (SELECT delivered_at, unnest(records) AS r FROM arrival_events)
  WHERE starts_with(r.event_name, 'ObjectCreated:') GROUP BY 1
) AS a ON a.landing_file = s.landing_file AND s.landed_at <= a.delivered_at
WHERE ends_with(s.landing_file, '.csv')
GROUP BY s.landing_file
