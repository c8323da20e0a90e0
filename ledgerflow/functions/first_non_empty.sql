-- Each chart row's first label that is neither NULL nor '', finest first.
SELECT account_number,
       coalesce(nullif(description, ''), nullif(sub_category, ''), nullif(category, ''), nullif(statement, ''), '') AS label
FROM account_chart
