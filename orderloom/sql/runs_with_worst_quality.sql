-- Load runs that lost the largest share of their rows to cleaning.
SELECT run_id, check_date, total_raw_rows, rejected_rows, data_quality_score
FROM quality_reports_current
WHERE total_raw_rows > 0
ORDER BY data_quality_score, run_id
LIMIT 20;
