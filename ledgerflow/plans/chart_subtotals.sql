-- uses: current_classified_actuals, plan_lines
-- Each row counts in the longest chart number its code begins with (plans: the equal one) and in all above it.
WITH rows AS (
    SELECT date, version, balance,
           (SELECT max(c.account_number) FROM account_chart c
            WHERE c.account_number IN (TRY_CAST(substr(r.account_code, 1, 2) AS BIGINT), TRY_CAST(substr(r.account_code, 1, 3) AS BIGINT),
                                       TRY_CAST(substr(r.account_code, 1, 4) AS BIGINT), TRY_CAST(substr(r.account_code, 1, 5) AS BIGINT))) AS own
    FROM current_classified_actuals r
    UNION ALL
    SELECT date, version, balance, (SELECT c.account_number FROM account_chart c WHERE c.account_number = TRY_CAST(p.account_code AS BIGINT)) AS own
    FROM plan_lines p
),
above AS (
    SELECT o.account_number AS own, a.account_number,
           (SELECT max(p.account_number) FROM account_chart p
            WHERE p.account_number <> a.account_number AND starts_with(CAST(a.account_number AS VARCHAR), CAST(p.account_number AS VARCHAR))) AS parent_number
    FROM account_chart o JOIN account_chart a ON starts_with(CAST(o.account_number AS VARCHAR), CAST(a.account_number AS VARCHAR))
)
SELECT a.account_number, a.parent_number, CAST(date_trunc('month', r.date) AS DATE) AS month, r.version,
       count(*) AS row_count, sum(r.balance) AS total
FROM rows r LEFT JOIN above a ON a.own = r.own
GROUP BY ALL
