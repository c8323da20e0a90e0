-- Journal dates parsed when exactly ISO (optionally with a time) and a real day, else NULL.
SELECT id, date,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS parsed
FROM move_lines
