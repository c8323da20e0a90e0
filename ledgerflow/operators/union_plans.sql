-- Forecast and budget sheets stacked by column name with their scenario.
SELECT *, 'Forecast' AS version FROM forecast_plan
UNION ALL BY NAME
SELECT *, 'Budget' AS version FROM budget_plan
