-- The forecast sheet with description and account number renamed, column order kept.
SELECT * RENAME (description AS account_name, account_number_pcg AS account_code) FROM forecast_plan
