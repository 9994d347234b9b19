-- flagged_share_by_agency: expected result in DuckDB over the shared case chain.
SELECT nome_orgao, count(*) AS cases,
  count(*) FILTER (WHERE s.prompt_safety_issues_clean <> 'none' OR s.response_safety_issues_clean <> 'none') AS flagged,
  count(*) FILTER (WHERE s.prompt_safety_issues_clean <> 'none' OR s.response_safety_issues_clean <> 'none') / count(*) AS share
FROM d LEFT JOIN dim_safety s USING (sk_safety) WHERE nome_orgao IS NOT NULL GROUP BY nome_orgao
