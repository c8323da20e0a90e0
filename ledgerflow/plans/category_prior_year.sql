-- uses: category_year_to_date
-- Year-to-date totals beside those up to the same calendar month one year earlier.
SELECT cur.*, prev.year_to_date AS prior_year_to_date,
       cur.year_to_date - prev.year_to_date AS year_to_date_change
FROM category_year_to_date AS cur
LEFT JOIN category_year_to_date AS prev
  ON cur.statement = prev.statement
 AND cur.category IS NOT DISTINCT FROM prev.category
 AND cur.version IS NOT DISTINCT FROM prev.version
 AND year(prev.month) = year(cur.month) - 1
 AND month(prev.month) <= month(cur.month)
QUALIFY row_number() OVER (
  PARTITION BY cur.statement, cur.category, cur.version, cur.month ORDER BY prev.month DESC
) = 1
