-- All versions of the '.csv' landing files.
SELECT DISTINCT landing_file, landed_at FROM case_submissions WHERE ends_with(landing_file, '.csv')
