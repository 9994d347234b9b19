-- reply_length_by_type: reply length against letter length per type, over cases that have both.
SELECT tipo_manifestacao, count(*) AS replies, median(length(completion) / length(prompt)) AS median_ratio,
  count(*) FILTER (length(completion) < length(prompt)) AS shorter_replies, count(DISTINCT completion) AS distinct_replies
FROM trusted WHERE prompt IS NOT NULL AND completion IS NOT NULL GROUP BY tipo_manifestacao
