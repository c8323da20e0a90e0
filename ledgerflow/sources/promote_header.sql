-- Export data cells named by their file's header cell at the same position.
WITH headers AS (SELECT export_file, cells AS header FROM template_rows WHERE row_no = 0),
positions AS (
    SELECT t.export_file, t.row_no, t.cells, h.header, unnest(generate_series(1, len(t.cells))) AS position
    FROM template_rows t JOIN headers h USING (export_file)
    WHERE t.row_no > 0
)
SELECT export_file, row_no, CAST(position AS INTEGER) AS position, header[position] AS column_name, cells[position] AS value
FROM positions
WHERE position <= len(header)
