-- safety_tag_census: expected result in DuckDB over the shared case chain.
SELECT 'prompt' AS side, prompt_safety_issues AS raw_value, any_value(prompt_safety_issues_clean) AS clean_value, count(*) AS rows FROM raw_rows GROUP BY prompt_safety_issues
UNION ALL
SELECT 'response', response_safety_issues, any_value(response_safety_issues_clean), count(*) FROM raw_rows GROUP BY response_safety_issues
