-- Compilation sheets of the plan workbooks (lock files skipped), one row per data row and month
-- cell, labelled by the chart row whose number equals the account cell.
WITH plan_rows AS (
    SELECT * FROM sheet_rows
    WHERE sheet = 'Compilation' AND NOT starts_with(string_split(workbook, '/')[-1], '~$')
),
headers AS (SELECT workbook, cells AS header FROM plan_rows WHERE row_no = 0),
data_rows AS (
    SELECT r.workbook, r.row_no, r.cells, h.header,
           CASE string_split(r.workbook, '/')[-1] WHEN 'forecast.xlsx' THEN 'Forecast' WHEN 'budget.xlsx' THEN 'Budget' END AS version
    FROM plan_rows r JOIN headers h USING (workbook)
    WHERE r.row_no > 0
),
month_cells AS (
    SELECT *, unnest(generate_series(5, len(header))) AS pos FROM data_rows
),
typed AS (
    SELECT workbook, version, cells[1] AS id, cells[4] AS account_name,
           CASE WHEN cells[3] IS NULL OR cells[3] IN ('', 'N/A', '#N/A', 'NULL', '#DIV/0!', '#REF!') THEN NULL ELSE cells[3] END AS account_code,
           CASE WHEN regexp_full_match(header[pos], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(header[pos], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS date,
           CASE WHEN cells[pos] IS NULL OR cells[pos] IN ('', 'N/A', '#N/A', 'NULL', '#DIV/0!', '#REF!') THEN NULL ELSE CAST(cells[pos] AS DOUBLE) END AS balance
    FROM month_cells
)
SELECT t.workbook, t.id, t.date,
       CASE t.version WHEN 'Forecast' THEN '00-Forecast' WHEN 'Budget' THEN '00-Budget' END AS name,
       CAST(NULL AS BIGINT) AS account_id, t.account_name, t.account_code,
       CAST(NULL AS DOUBLE) AS debit, CAST(NULL AS DOUBLE) AS credit, t.balance,
       c.statement, c.category, c.sub_category, c.description, t.version
FROM typed t
LEFT JOIN account_chart c
       ON c.account_number = CASE WHEN regexp_full_match(t.account_code, '[0-9]+') THEN CAST(t.account_code AS BIGINT) END
