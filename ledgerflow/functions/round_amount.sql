-- Forecast amounts per month, rounded half-even to the cent from their shortest decimal text.
WITH cells AS (FROM forecast_plan UNPIVOT INCLUDE NULLS (cell FOR period IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))),
amounts AS (
    SELECT id, make_date(CAST(substr(period, 2, 4) AS INTEGER), CAST(substr(period, 7, 2) AS INTEGER), 1) AS date,
           CASE WHEN isnan(cell) THEN NULL ELSE cell END AS balance
    FROM cells
)
SELECT id, date, balance,
       CASE WHEN abs(balance) < 1e17
            THEN CAST(round_even(CAST(CAST(balance AS VARCHAR) AS DECIMAL(38, 21)), 2) AS DOUBLE)
            ELSE balance END AS rounded
FROM amounts
