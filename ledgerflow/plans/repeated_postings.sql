-- Current lines of equal company, account and balance, each at most five days after the one before.
WITH lines AS (
    SELECT id, company_id, account_id, balance, parent_state,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS date
    FROM (SELECT * FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
),
starts AS (
    SELECT *, coalesce(date - lag(date) OVER (PARTITION BY company_id, account_id, balance ORDER BY date, id) > 5, TRUE) AS start
    FROM lines WHERE balance <> 0 AND date IS NOT NULL
),
chains AS (
    SELECT *, count(*) FILTER (start) OVER (PARTITION BY company_id, account_id, balance ORDER BY date, id) AS chain FROM starts
)
SELECT id, company_id, account_id, balance, date, parent_state,
       min(id) OVER (PARTITION BY company_id, account_id, balance, chain) AS group_id,
       count(*) OVER (PARTITION BY company_id, account_id, balance, chain) AS line_count
FROM chains
QUALIFY line_count > 1
