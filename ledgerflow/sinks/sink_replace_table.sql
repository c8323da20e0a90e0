-- The ERP accounts, exactly as landed.
SELECT * FROM erp_accounts
