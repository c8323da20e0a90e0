-- uses: current_classified_actuals, plan_lines
-- Statements from the chart and from one with corrected labels, for each account code and plan number.
WITH labels(name) AS (VALUES ('Compte de résultats'), ('Trésorerie'), ('Dette cumulée'), ('Bilan'), ('Hors bilan')),
changed AS (
    SELECT account_number, statement AS old,
           CASE WHEN regexp_full_match(statement, '\s*') THEN ''
                ELSE coalesce((SELECT l.name FROM labels l
                               WHERE lower(strip_accents(nfc_normalize(l.name))) = lower(strip_accents(nfc_normalize(regexp_replace(statement, '^\s+|\s+$', '', 'g'))))), statement) END AS new
    FROM account_chart
),
actuals AS (
    SELECT r.*, TRY_CAST(substr(account_code, 1, 2) AS BIGINT) AS k2, TRY_CAST(substr(account_code, 1, 3) AS BIGINT) AS k3,
           TRY_CAST(substr(account_code, 1, 4) AS BIGINT) AS k4, TRY_CAST(substr(account_code, 1, 5) AS BIGINT) AS k5
    FROM current_classified_actuals r
),
rows AS (
    SELECT r.statement AS statement_before, coalesce(nullif(c5.new, ''), nullif(c4.new, ''), nullif(c3.new, ''), nullif(c2.new, ''), '') AS statement_after,
           version, date, balance
    FROM actuals r
    LEFT JOIN changed c2 ON c2.account_number = k2 LEFT JOIN changed c3 ON c3.account_number = k3
    LEFT JOIN changed c4 ON c4.account_number = k4 LEFT JOIN changed c5 ON c5.account_number = k5
    UNION ALL
    SELECT c.old, c.new, version, date, balance FROM plan_lines p LEFT JOIN changed c ON c.account_number = TRY_CAST(p.account_code AS BIGINT)
)
SELECT statement_before, statement_after, version, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS row_count, sum(balance) AS total
FROM rows WHERE statement_before IS DISTINCT FROM statement_after
GROUP BY ALL
