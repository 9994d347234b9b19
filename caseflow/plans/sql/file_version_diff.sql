-- file_version_diff: expected result in DuckDB over the shared case chain.
WITH versions AS (
  SELECT landing_file, landed_at, count(*) AS n FROM case_submissions GROUP BY ALL
), pairs AS (
  SELECT landing_file, landed_at AS from_landed_at, lead(landed_at) OVER w AS to_landed_at, n AS from_rows, lead(n) OVER w AS to_rows
  FROM versions WINDOW w AS (PARTITION BY landing_file ORDER BY landed_at)
), content AS (
  SELECT landing_file, landed_at, enhanced_prompt, enhanced_completion, assunto, completion, nome_orgao, prompt, tipo_manifestacao,
    prompt_safety_issues, response_safety_issues, count(*) AS n
  FROM case_submissions GROUP BY ALL
), kept AS (
  SELECT p.landing_file, p.from_landed_at, sum(least(a.n, b.n)) AS kept
  FROM pairs p
  JOIN content a ON a.landing_file = p.landing_file AND a.landed_at = p.from_landed_at
  JOIN content b ON b.landing_file = p.landing_file AND b.landed_at = p.to_landed_at
    AND a.enhanced_prompt IS NOT DISTINCT FROM b.enhanced_prompt AND a.enhanced_completion IS NOT DISTINCT FROM b.enhanced_completion
    AND a.assunto IS NOT DISTINCT FROM b.assunto AND a.completion IS NOT DISTINCT FROM b.completion
    AND a.nome_orgao IS NOT DISTINCT FROM b.nome_orgao AND a.prompt IS NOT DISTINCT FROM b.prompt
    AND a.tipo_manifestacao IS NOT DISTINCT FROM b.tipo_manifestacao
    AND a.prompt_safety_issues IS NOT DISTINCT FROM b.prompt_safety_issues
    AND a.response_safety_issues IS NOT DISTINCT FROM b.response_safety_issues
  GROUP BY ALL
)
SELECT p.landing_file, timezone('UTC', p.from_landed_at) AS from_landed_at, timezone('UTC', p.to_landed_at) AS to_landed_at, p.from_rows, p.to_rows,
  CAST(coalesce(k.kept, 0) AS BIGINT) AS kept, CAST(p.to_rows - coalesce(k.kept, 0) AS BIGINT) AS added,
  CAST(p.from_rows - coalesce(k.kept, 0) AS BIGINT) AS removed
FROM pairs p LEFT JOIN kept k USING (landing_file, from_landed_at)
WHERE p.to_landed_at IS NOT NULL
