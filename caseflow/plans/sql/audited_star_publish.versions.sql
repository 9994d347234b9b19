-- The last version of each '.csv' landing file on each UTC day.
SELECT landing_file, max(landed_at) AS landed_at FROM case_submissions WHERE ends_with(landing_file, '.csv')
GROUP BY landing_file, CAST(timezone('UTC', landed_at) AS DATE)
