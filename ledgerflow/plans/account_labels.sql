-- Labels of every ERP account: each label is its deepest non-empty value among the chart rows
-- whose key is the integer value of the code's first 2, 3, 4 or 5 characters, else ''.
WITH keyed AS (
    SELECT id, name, code,
           CASE WHEN regexp_full_match(substr(code, 1, 2), '[0-9]+') THEN CAST(substr(code, 1, 2) AS BIGINT) END AS k2,
           CASE WHEN regexp_full_match(substr(code, 1, 3), '[0-9]+') THEN CAST(substr(code, 1, 3) AS BIGINT) END AS k3,
           CASE WHEN regexp_full_match(substr(code, 1, 4), '[0-9]+') THEN CAST(substr(code, 1, 4) AS BIGINT) END AS k4,
           CASE WHEN regexp_full_match(substr(code, 1, 5), '[0-9]+') THEN CAST(substr(code, 1, 5) AS BIGINT) END AS k5
    FROM erp_accounts
)
SELECT k.id, k.name, k.code,
       (c2.account_number IS NOT NULL OR c3.account_number IS NOT NULL
        OR c4.account_number IS NOT NULL OR c5.account_number IS NOT NULL) AS chart_match,
       coalesce(nullif(c5.statement, ''), nullif(c4.statement, ''), nullif(c3.statement, ''), nullif(c2.statement, ''), '') AS statement,
       coalesce(nullif(c5.category, ''), nullif(c4.category, ''), nullif(c3.category, ''), nullif(c2.category, ''), '') AS category,
       coalesce(nullif(c5.sub_category, ''), nullif(c4.sub_category, ''), nullif(c3.sub_category, ''), nullif(c2.sub_category, ''), '') AS sub_category,
       coalesce(nullif(c5.description, ''), nullif(c4.description, ''), nullif(c3.description, ''), nullif(c2.description, ''), '') AS description
FROM keyed k
LEFT JOIN account_chart c2 ON c2.account_number = k.k2
LEFT JOIN account_chart c3 ON c3.account_number = k.k3
LEFT JOIN account_chart c4 ON c4.account_number = k.k4
LEFT JOIN account_chart c5 ON c5.account_number = k.k5
