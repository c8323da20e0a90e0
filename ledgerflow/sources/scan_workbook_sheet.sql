-- Data rows of the Compilation sheets (lock files skipped) with their header; missing cells NULL.
WITH plan_rows AS (
    SELECT * FROM sheet_rows
    WHERE sheet = 'Compilation' AND NOT starts_with(string_split(workbook, '/')[-1], '~$')
),
headers AS (SELECT workbook, cells AS header FROM plan_rows WHERE row_no = 0)
SELECT r.workbook, r.row_no, h.header,
       list_transform(r.cells, lambda c: CASE WHEN c IN ('', 'N/A', '#N/A', 'NULL', '#DIV/0!', '#REF!') THEN NULL ELSE c END) AS cells
FROM plan_rows r
JOIN headers h USING (workbook)
WHERE r.row_no > 0
