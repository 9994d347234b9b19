-- type_trend_by_month: cases per load month and type, zeros included, and the change from the month before.
WITH typed AS (
  SELECT make_date(ano, mes, 1) AS month, tipo_manifestacao FROM d JOIN dim_tempo USING (sk_tempo) WHERE tipo_manifestacao IS NOT NULL AND ano IS NOT NULL
),
grid AS (
  SELECT t.tipo_manifestacao, CAST(m.month AS DATE) AS month
  FROM (SELECT DISTINCT tipo_manifestacao FROM typed) AS t,
    (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM typed) AS m
),
filled AS (
  SELECT g.month, g.tipo_manifestacao, count(t.month) AS cases
  FROM grid AS g LEFT JOIN typed AS t ON g.month = t.month AND g.tipo_manifestacao = t.tipo_manifestacao GROUP BY ALL
)
SELECT CAST(year(month) AS INTEGER) AS ano, CAST(month(month) AS INTEGER) AS mes, tipo_manifestacao, cases,
  cases - lag(cases) OVER (PARTITION BY tipo_manifestacao ORDER BY month) AS change
FROM filled
