-- uses: classified_actuals
-- Once every landed line has streamed in: exactly the classified actuals, each row once.
SELECT * FROM classified_actuals
