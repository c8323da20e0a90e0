-- uses: account_labels
-- Every journal line with its account's labels ('' when unknown), its date parsed and its sign flipped.
SELECT CAST(m.id AS VARCHAR) AS id,
       CASE WHEN regexp_full_match(m.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(m.date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS date,
       m.name, m.account_id, a.name AS account_name, a.code AS account_code, m.debit, m.credit,
       0 - m.balance AS balance,
       coalesce(a.statement, '') AS statement, coalesce(a.category, '') AS category,
       coalesce(a.sub_category, '') AS sub_category, coalesce(a.description, '') AS description,
       'Actuals' AS version
FROM move_lines m
LEFT JOIN account_labels a ON a.id = m.account_id
