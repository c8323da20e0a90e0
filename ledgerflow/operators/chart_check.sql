-- Chart account numbers that are NULL or repeated, with their row count.
SELECT account_number, count(*) AS row_count
FROM account_chart
GROUP BY account_number
HAVING account_number IS NULL OR count(*) > 1
