-- Month headers (position 5 on) of every Compilation sheet, parsed as dates.
WITH headers AS (SELECT workbook, cells FROM sheet_rows WHERE sheet = 'Compilation' AND row_no = 0),
positions AS (SELECT workbook, cells, unnest(generate_series(5, len(cells))) AS position FROM headers)
SELECT workbook, CAST(position AS INTEGER) AS position, cells[position] AS header,
       CASE WHEN regexp_full_match(cells[position], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(cells[position], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS period
FROM positions
