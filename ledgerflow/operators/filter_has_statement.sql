-- uses: plan_lines
-- Plan rows whose chart statement is present.
SELECT * FROM plan_lines WHERE statement IS NOT NULL
