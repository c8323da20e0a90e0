-- uses: split_measures
-- Row counts and amount totals of the four statements by statement, month and scenario.
SELECT statement, CAST(date_trunc('month', date) AS DATE) AS month, version,
       count(*) AS row_count, sum(budget) AS budget_total, sum(actuals_forecast) AS actuals_forecast_total
FROM split_measures
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
GROUP BY ALL
