-- uses: classified_actuals, plan_lines
-- All classified actuals, and the plan rows whose chart row gives a statement.
SELECT * FROM classified_actuals
UNION ALL
SELECT * FROM plan_lines WHERE statement IS NOT NULL
