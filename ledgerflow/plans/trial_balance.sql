-- Monthly trial balance of the latest version of each journal line.
WITH current_lines AS (
    SELECT * FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
),
monthly AS (
    SELECT company_id, account_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(date_trunc('month', try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) AS DATE) END AS month,
           sum(debit) AS debit, sum(credit) AS credit
    FROM current_lines GROUP BY ALL
),
running AS (
    SELECT *, sum(debit - credit) OVER (PARTITION BY company_id, account_id ORDER BY month NULLS FIRST) AS closing FROM monthly
)
SELECT r.company_id, r.account_id, r.month, a.code AS account_code, a.name AS account_name,
       round(r.closing - r.debit + r.credit, 2) AS opening, round(r.debit, 2) AS debit,
       round(r.credit, 2) AS credit, round(r.closing, 2) AS closing
FROM running r LEFT JOIN erp_accounts a ON a.id = r.account_id
