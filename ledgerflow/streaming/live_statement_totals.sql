-- uses: current_statement_totals
-- Once all lines are in, the live totals are those of one run over the whole journal.
SELECT * FROM current_statement_totals
