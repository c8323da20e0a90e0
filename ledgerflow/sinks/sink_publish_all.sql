-- uses: financial_reporting_run
-- Row counts of the six published tables.
SELECT * FROM financial_reporting_run
