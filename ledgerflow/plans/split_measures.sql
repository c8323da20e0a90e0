-- uses: ledger
-- Every ledger row with its amount moved to budget or actuals_forecast by scenario.
SELECT id, date, name, account_id, account_name, account_code, debit, credit,
       CASE WHEN version = 'Budget' THEN balance END AS budget,
       statement, category, sub_category, description, version,
       CASE WHEN version IN ('Actuals', 'Forecast') THEN balance END AS actuals_forecast
FROM ledger
