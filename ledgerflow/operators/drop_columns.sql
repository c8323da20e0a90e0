-- The chart without its sorting key.
SELECT account_number, statement, category, sub_category, description FROM account_chart
