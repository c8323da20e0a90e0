-- The latest version (greatest write_date) of each journal line id.
SELECT * FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
