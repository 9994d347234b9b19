-- agency_reply_rate: cases, replied cases and reply share per agency.
SELECT nome_orgao, count(*) AS cases, count(completion) AS replied, count(completion) / count(*) AS reply_rate
FROM trusted WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
