-- Month cells of the Compilation data rows (lock files skipped) as numbers; missing cells NULL.
WITH positions AS (
    SELECT workbook, row_no, cells, unnest(generate_series(5, len(cells))) AS position
    FROM sheet_rows
    WHERE sheet = 'Compilation' AND row_no > 0 AND NOT starts_with(string_split(workbook, '/')[-1], '~$')
)
SELECT workbook, row_no, CAST(position AS INTEGER) AS position,
       CASE WHEN cells[position] IS NULL OR cells[position] IN ('', 'N/A', '#N/A', 'NULL', '#DIV/0!', '#REF!') THEN NULL
            ELSE CAST(cells[position] AS DOUBLE) END AS value
FROM positions
