-- The latest versions at the start of 2026 against the latest of all, where cancelled lines stand for deleted ones.
WITH old AS (
    SELECT * FROM move_lines WHERE write_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
),
new AS (
    SELECT * FROM (SELECT * FROM move_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
    WHERE parent_state <> 'cancel'
),
joined AS (
    SELECT coalesce(o.id, n.id) AS id, o.id AS old_id, n.id AS new_id, o.balance AS balance_before, n.balance AS balance_after,
           list_filter([
               CASE WHEN o.date IS DISTINCT FROM n.date THEN 'date' END, CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
               CASE WHEN o.account_id IS DISTINCT FROM n.account_id THEN 'account_id' END,
               CASE WHEN o.company_id IS DISTINCT FROM n.company_id THEN 'company_id' END,
               CASE WHEN o.parent_state IS DISTINCT FROM n.parent_state THEN 'parent_state' END,
               CASE WHEN o.debit IS DISTINCT FROM n.debit THEN 'debit' END, CASE WHEN o.credit IS DISTINCT FROM n.credit THEN 'credit' END,
               CASE WHEN o.balance IS DISTINCT FROM n.balance THEN 'balance' END
           ], lambda x: x IS NOT NULL) AS differs
    FROM old o FULL JOIN new n ON o.id = n.id
)
SELECT id, CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN old_id IS NULL OR new_id IS NULL THEN [] ELSE differs END AS changed_columns, balance_before, balance_after
FROM joined
WHERE old_id IS NULL OR new_id IS NULL OR len(differs) > 0
