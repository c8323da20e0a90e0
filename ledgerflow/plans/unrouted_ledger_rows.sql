-- uses: ledger
-- Ledger rows outside the four published statements, counted by statement label and scenario.
SELECT statement, version, count(*) AS row_count, sum(balance) AS balance_total
FROM ledger
WHERE statement NOT IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
GROUP BY statement, version
