-- Integer values of the first 2 to 5 characters of every account code; NULL where those are not all digits.
SELECT id, code,
       CASE WHEN regexp_full_match(substr(code, 1, 2), '[0-9]+') THEN CAST(substr(code, 1, 2) AS BIGINT) END AS key_2,
       CASE WHEN regexp_full_match(substr(code, 1, 3), '[0-9]+') THEN CAST(substr(code, 1, 3) AS BIGINT) END AS key_3,
       CASE WHEN regexp_full_match(substr(code, 1, 4), '[0-9]+') THEN CAST(substr(code, 1, 4) AS BIGINT) END AS key_4,
       CASE WHEN regexp_full_match(substr(code, 1, 5), '[0-9]+') THEN CAST(substr(code, 1, 5) AS BIGINT) END AS key_5
FROM erp_accounts
