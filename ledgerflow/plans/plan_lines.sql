-- Forecast and budget sheets, one row per sheet row and month, labelled by the chart row
-- whose account number equals the sheet's exactly.
WITH sheets AS (
    SELECT 'Forecast' AS version, '00-Forecast' AS entry_name, * FROM forecast_plan
    UNION ALL BY NAME
    SELECT 'Budget' AS version, '00-Budget' AS entry_name, * FROM budget_plan
),
cells AS (
    FROM sheets UNPIVOT INCLUDE NULLS (cell FOR period IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
)
SELECT CAST(s.id AS VARCHAR) AS id,
       make_date(CAST(substr(s.period, 2, 4) AS INTEGER), CAST(substr(s.period, 7, 2) AS INTEGER), 1) AS date,
       s.entry_name AS name, CAST(NULL AS BIGINT) AS account_id, s.description AS account_name,
       CAST(s.account_number_pcg AS VARCHAR) AS account_code,
       CAST(NULL AS DOUBLE) AS debit, CAST(NULL AS DOUBLE) AS credit,
       CASE WHEN isnan(s.cell) THEN NULL ELSE s.cell END AS balance,
       c.statement, c.category, c.sub_category, c.description, s.version
FROM cells s
LEFT JOIN account_chart c ON c.account_number = s.account_number_pcg
