-- uses: current_classified_actuals
-- Current actuals in euros, by the latest rate on or before the date of each line.
WITH current_lines AS (
    SELECT id, company_id FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
),
placed AS (
    SELECT a.*, l.company_id, c.currency
    FROM current_classified_actuals a
    JOIN current_lines l ON CAST(l.id AS VARCHAR) = a.id
    LEFT JOIN companies c ON c.company_id = l.company_id
),
quoted AS (
    SELECT p.*, CASE WHEN p.currency = 'EUR' THEN 1.0::DOUBLE ELSE r.eur_per_unit END AS rate
    FROM placed p ASOF LEFT JOIN currency_rates r ON p.currency = r.currency AND p.date >= r.rate_date
)
SELECT id, date, company_id, currency, statement, category, sub_category, description, balance, rate, balance * rate AS balance_eur
FROM quoted
