-- Chart category and sub-category with every 'fici' replaced by 'financi'.
SELECT account_number, replace(category, 'fici', 'financi') AS category,
       replace(sub_category, 'fici', 'financi') AS sub_category
FROM account_chart
