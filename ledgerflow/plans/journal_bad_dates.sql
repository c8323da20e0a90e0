-- Journal lines whose date is NULL or not exactly an ISO date (optionally with a time).
SELECT id, date, write_date,
       CASE WHEN date IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM move_lines
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NULL
