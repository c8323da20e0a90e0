-- uses: classified_actuals, workbook_plan_lines
-- Classified actuals and the workbook plan rows that have a chart statement.
SELECT * FROM classified_actuals
UNION ALL
SELECT * EXCLUDE (workbook) FROM workbook_plan_lines WHERE statement IS NOT NULL
