-- agency_backlog_by_month: every agency in every month of the loads.
WITH months AS (
  SELECT nome_orgao, completion, date_trunc('month', timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ))) AS month FROM trusted
), every AS (
  SELECT DISTINCT nome_orgao, m.month FROM months, (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM months) AS m
)
SELECT e.nome_orgao, CAST(year(e.month) AS INTEGER) AS ano, CAST(month(e.month) AS INTEGER) AS mes,
  count(*) FILTER (c.month = e.month) AS cases,
  count(*) FILTER (c.month = e.month AND c.completion IS NULL) AS unanswered,
  count(*) FILTER (c.month <= e.month AND c.completion IS NULL) AS backlog
FROM every AS e JOIN months AS c ON c.nome_orgao IS NOT DISTINCT FROM e.nome_orgao
GROUP BY e.nome_orgao, e.month
