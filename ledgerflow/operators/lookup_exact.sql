-- Forecast sheet rows with the labels of the chart row whose number equals theirs.
SELECT f.id, f.account_number_pcg, f.statement AS plan_statement,
       c.statement, c.category, c.sub_category, c.description, c.sorting_key
FROM forecast_plan f
LEFT JOIN account_chart c ON c.account_number = f.account_number_pcg
