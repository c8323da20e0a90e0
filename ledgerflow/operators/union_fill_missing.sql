-- uses: classified_actuals, plan_lines
-- Classified actuals and all plan rows, matched by column name.
SELECT * FROM classified_actuals
UNION ALL
SELECT * FROM plan_lines
