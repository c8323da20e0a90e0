-- uses: split_measures
-- Actual, forecast and budget totals per statement, category and month, and actual minus budget.
WITH routed AS (
    SELECT * FROM split_measures
    WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
),
totals AS (
    SELECT statement, category, CAST(date_trunc('month', date) AS DATE) AS month,
           sum(CASE WHEN version = 'Actuals' THEN actuals_forecast END) AS actual_total,
           sum(CASE WHEN version = 'Forecast' THEN actuals_forecast END) AS forecast_total,
           sum(budget) AS budget_total
    FROM routed
    GROUP BY ALL
)
SELECT *, coalesce(actual_total, 0) - coalesce(budget_total, 0) AS actual_vs_budget FROM totals
