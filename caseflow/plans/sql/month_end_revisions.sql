-- month_end_revisions: cases per type at each month end, then and now, over all versions of '.csv' files.
WITH typed AS (
  SELECT landing_file, timezone('UTC', landed_at) AS landed_at,
    trim(regexp_replace(CASE WHEN tipo_manifestacao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tipo_manifestacao END, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS t
  FROM case_submissions WHERE ends_with(landing_file, '.csv')
),
ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH, date_trunc('month', max(landed_at)), INTERVAL 1 MONTH)) AS e FROM typed
),
standing AS (
  SELECT e, landing_file, max(landed_at) FILTER (landed_at < e) AS then_at, max(landed_at) AS now_at
  FROM typed, ends GROUP BY ALL HAVING min(landed_at) < e
),
counted AS (
  SELECT CAST(e AS DATE) AS month_end, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS tipo_manifestacao,
    count(*) FILTER (landed_at = then_at) AS reported, count(*) FILTER (landed_at = now_at) AS current
  FROM typed JOIN standing USING (landing_file) GROUP BY ALL
)
SELECT month_end, tipo_manifestacao, reported, current, current - reported AS revision FROM counted WHERE reported > 0 OR current > 0
