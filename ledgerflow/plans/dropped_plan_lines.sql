-- uses: plan_lines
-- Plan rows without a chart statement, and whether the chart lacks the number or only its statement.
SELECT p.version, p.id, p.account_code, p.date, p.balance,
       CASE WHEN EXISTS (SELECT 1 FROM account_chart c WHERE CAST(c.account_number AS VARCHAR) = p.account_code)
            THEN 'no_statement' ELSE 'no_chart_row' END AS reason
FROM plan_lines p
WHERE p.statement IS NULL
