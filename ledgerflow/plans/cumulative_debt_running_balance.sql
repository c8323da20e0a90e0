-- uses: cumulative_debt
-- Actual debt movements summed by month, with the running total over months.
WITH monthly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(actuals_forecast) AS month_total
    FROM cumulative_debt
    WHERE version = 'Actuals' AND date IS NOT NULL
    GROUP BY 1
)
SELECT month, month_total, sum(month_total) OVER (ORDER BY month) AS running_total FROM monthly
