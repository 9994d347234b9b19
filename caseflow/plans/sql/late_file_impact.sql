-- late_file_impact: cases of files that landed after their folder date, per agency and month of that date.
WITH dated AS (
  SELECT trim(regexp_replace(nome_orgao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS nome_orgao, CAST(timezone('UTC', landed_at) AS DATE) AS landed,
    list_filter(list_transform(regexp_extract_all(landing_file, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), lambda x: CAST(TRY_STRPTIME(x, '%Y/%m/%d') AS DATE)), lambda x: x IS NOT NULL)[1] AS due
  FROM upserted
)
SELECT nome_orgao, CAST(year(due) AS INTEGER) AS ano, CAST(month(due) AS INTEGER) AS mes, count(*) AS cases,
  count(*) FILTER (landed > due) AS late_cases, count(*) FILTER (landed > due) / count(*) AS late_share,
  avg(date_diff('day', due, landed)) FILTER (landed > due) AS avg_days_late
FROM dated WHERE due IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (landed > due) > 0
