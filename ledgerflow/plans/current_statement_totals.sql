-- uses: current_classified_actuals, plan_lines
-- Totals of the four statements by month and scenario over current journal lines and plan rows.
WITH rows AS (
    SELECT statement, date, version, balance FROM current_classified_actuals
    UNION ALL
    SELECT statement, date, version, balance FROM plan_lines
)
SELECT statement, CAST(date_trunc('month', date) AS DATE) AS month, version, count(*) AS row_count,
       sum(balance) FILTER (version = 'Budget') AS budget_total,
       sum(balance) FILTER (version <> 'Budget') AS actuals_forecast_total
FROM rows
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
GROUP BY ALL
