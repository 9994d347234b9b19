-- audited_star_publish: for each day, the cases of every file's last version from a good day.
WITH v AS (
  SELECT landing_file, landed_at, CAST(timezone('UTC', landed_at) AS DATE) AS load_date, count(*) AS cases,
    count(*) FILTER (coalesce(regexp_replace(tipo_manifestacao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'), '') = ''
      OR coalesce(regexp_replace(nome_orgao, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'), '') = '') AS unusable
  FROM upserted GROUP BY landing_file, landed_at
), days AS (
  SELECT load_date, count(*) AS files, CAST(sum(cases) AS BIGINT) AS cases, sum(unusable) / sum(cases) AS unusable_share,
    sum(unusable) / sum(cases) <= 0.05 AS published
  FROM v GROUP BY load_date
), in_force AS (
  SELECT d.load_date, v.landing_file, arg_max(v.cases, v.landed_at) AS cases
  FROM days AS d JOIN v ON v.load_date <= d.load_date JOIN days AS p ON p.load_date = v.load_date AND p.published
  GROUP BY d.load_date, v.landing_file
)
SELECT d.load_date, d.files, d.cases, d.unusable_share, d.published,
  CAST(coalesce((SELECT sum(f.cases) FROM in_force AS f WHERE f.load_date = d.load_date), 0) AS BIGINT) AS total_cases
FROM days AS d
