-- uses: classified_actuals
-- Each journal line's resolved labels.
SELECT CAST(id AS BIGINT) AS id, account_code, statement, category, sub_category, description
FROM classified_actuals
