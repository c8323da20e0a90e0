-- Exported account templates, fields found by the header row of their file.
WITH headers AS (SELECT export_file, cells AS header FROM template_rows WHERE row_no = 0)
SELECT CAST(t.cells[list_position(h.header, 'id')] AS BIGINT) AS id,
       t.cells[list_position(h.header, 'name')] AS name,
       t.cells[list_position(h.header, 'account_type')] AS account_type,
       t.cells[list_position(h.header, 'chart_template_id')] AS chart_template_id,
       t.cells[list_position(h.header, 'code')] AS code
FROM template_rows t
JOIN headers h USING (export_file)
WHERE t.row_no > 0
