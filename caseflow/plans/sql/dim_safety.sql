-- dim_safety: expected result in DuckDB over the shared case chain.
SELECT sk_safety, prompt_safety_issues_clean, response_safety_issues_clean FROM dim_safety
