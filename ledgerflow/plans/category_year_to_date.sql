-- uses: split_measures
-- Monthly totals per statement, category and scenario, with the running total within each year.
WITH monthly AS (
    SELECT statement, category, version, CAST(date_trunc('month', date) AS DATE) AS month,
           sum(coalesce(budget, actuals_forecast)) AS month_total
    FROM split_measures
    WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan') AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(month_total) OVER (PARTITION BY statement, category, version, year(month) ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM monthly
