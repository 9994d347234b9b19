-- public_case_release: rows lose their subject, then their agency, while fewer than five are alike.
WITH c AS (
  SELECT CAST(substr(_ingested_at, 1, 7) || '-01' AS DATE) AS load_month, tipo_manifestacao, nome_orgao, assunto FROM trusted
), first_step AS (
  SELECT load_month, tipo_manifestacao, nome_orgao, CASE WHEN n >= 5 THEN assunto END AS assunto
  FROM (SELECT *, count(*) OVER (PARTITION BY load_month, tipo_manifestacao, nome_orgao, assunto) AS n FROM c)
), second_step AS (
  SELECT load_month, tipo_manifestacao, CASE WHEN n >= 5 THEN nome_orgao END AS nome_orgao, CASE WHEN n >= 5 THEN assunto END AS assunto
  FROM (SELECT *, count(*) OVER (PARTITION BY load_month, tipo_manifestacao, nome_orgao, assunto) AS n FROM first_step)
)
SELECT load_month, tipo_manifestacao, nome_orgao, assunto, count(*) AS cases FROM second_step GROUP BY ALL HAVING count(*) >= 5
