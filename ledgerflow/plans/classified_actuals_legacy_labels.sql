-- Journal lines labelled as the older reports did: a missing candidate reads 'nan', every 'nan' is
-- deleted, the deepest non-empty candidate wins, then 'fici' becomes 'financi' in two labels.
WITH keyed AS (
    SELECT id,
           CASE WHEN regexp_full_match(substr(code, 1, 2), '[0-9]+') THEN CAST(substr(code, 1, 2) AS BIGINT) END AS k2,
           CASE WHEN regexp_full_match(substr(code, 1, 3), '[0-9]+') THEN CAST(substr(code, 1, 3) AS BIGINT) END AS k3,
           CASE WHEN regexp_full_match(substr(code, 1, 4), '[0-9]+') THEN CAST(substr(code, 1, 4) AS BIGINT) END AS k4,
           CASE WHEN regexp_full_match(substr(code, 1, 5), '[0-9]+') THEN CAST(substr(code, 1, 5) AS BIGINT) END AS k5
    FROM erp_accounts
),
candidates AS (
    SELECT k.id,
           replace(coalesce(c2.statement, 'nan'), 'nan', '') AS s2, replace(coalesce(c3.statement, 'nan'), 'nan', '') AS s3,
           replace(coalesce(c4.statement, 'nan'), 'nan', '') AS s4, replace(coalesce(c5.statement, 'nan'), 'nan', '') AS s5,
           replace(coalesce(c2.category, 'nan'), 'nan', '') AS g2, replace(coalesce(c3.category, 'nan'), 'nan', '') AS g3,
           replace(coalesce(c4.category, 'nan'), 'nan', '') AS g4, replace(coalesce(c5.category, 'nan'), 'nan', '') AS g5,
           replace(coalesce(c2.sub_category, 'nan'), 'nan', '') AS u2, replace(coalesce(c3.sub_category, 'nan'), 'nan', '') AS u3,
           replace(coalesce(c4.sub_category, 'nan'), 'nan', '') AS u4, replace(coalesce(c5.sub_category, 'nan'), 'nan', '') AS u5,
           replace(coalesce(c2.description, 'nan'), 'nan', '') AS d2, replace(coalesce(c3.description, 'nan'), 'nan', '') AS d3,
           replace(coalesce(c4.description, 'nan'), 'nan', '') AS d4, replace(coalesce(c5.description, 'nan'), 'nan', '') AS d5
    FROM keyed k
    LEFT JOIN account_chart c2 ON c2.account_number = k.k2
    LEFT JOIN account_chart c3 ON c3.account_number = k.k3
    LEFT JOIN account_chart c4 ON c4.account_number = k.k4
    LEFT JOIN account_chart c5 ON c5.account_number = k.k5
),
labelled AS (
    SELECT id,
           coalesce(nullif(s5, ''), nullif(s4, ''), nullif(s3, ''), nullif(s2, ''), '') AS statement,
           replace(coalesce(nullif(g5, ''), nullif(g4, ''), nullif(g3, ''), nullif(g2, ''), ''), 'fici', 'financi') AS category,
           replace(coalesce(nullif(u5, ''), nullif(u4, ''), nullif(u3, ''), nullif(u2, ''), ''), 'fici', 'financi') AS sub_category,
           coalesce(nullif(d5, ''), nullif(d4, ''), nullif(d3, ''), nullif(d2, ''), '') AS description
    FROM candidates
)
SELECT CAST(m.id AS VARCHAR) AS id,
       coalesce(a.statement, '') AS statement, coalesce(a.category, '') AS category,
       coalesce(a.sub_category, '') AS sub_category, coalesce(a.description, '') AS description,
       0 - m.balance AS balance
FROM move_lines m
LEFT JOIN labelled a ON a.id = m.account_id
