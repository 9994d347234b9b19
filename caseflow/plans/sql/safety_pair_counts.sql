-- safety_pair_counts: expected result in DuckDB over the shared case chain.
SELECT s.prompt_safety_issues_clean, s.response_safety_issues_clean, count(*) AS cases,
  100.0 * count(*) / (SELECT count(*) FROM fact) AS percent
FROM fact JOIN dim_safety s USING (sk_safety) GROUP BY ALL
