-- The first five chart rows by account number, ties broken by every other column.
SELECT * FROM account_chart
ORDER BY account_number NULLS FIRST, statement NULLS FIRST, category NULLS FIRST,
         sub_category NULLS FIRST, description NULLS FIRST, sorting_key NULLS FIRST
LIMIT 5
