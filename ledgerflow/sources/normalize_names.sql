-- Every header cell of the Compilation sheets, lock files included, with its lower-cased name.
WITH headers AS (SELECT workbook, cells FROM sheet_rows WHERE sheet = 'Compilation' AND row_no = 0),
positions AS (SELECT workbook, cells, unnest(generate_series(1, len(cells))) AS i FROM headers)
SELECT workbook, CAST(i - 1 AS INTEGER) AS position, cells[i] AS name, lower(cells[i]) AS normalized
FROM positions
