-- uses: current_classified_actuals, plan_lines
-- The four statements with a line per category and scenario and a column per month.
WITH rows AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (SELECT * FROM current_classified_actuals UNION ALL BY NAME SELECT * FROM plan_lines)
    WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
)
SELECT statement, category, sub_category, version,
       sum(balance) FILTER (month = DATE '2024-01-01') AS m2024_01,
       sum(balance) FILTER (month = DATE '2024-02-01') AS m2024_02,
       sum(balance) FILTER (month = DATE '2024-03-01') AS m2024_03,
       sum(balance) FILTER (month = DATE '2024-04-01') AS m2024_04,
       sum(balance) FILTER (month = DATE '2024-05-01') AS m2024_05,
       sum(balance) FILTER (month = DATE '2024-06-01') AS m2024_06,
       sum(balance) FILTER (month = DATE '2024-07-01') AS m2024_07,
       sum(balance) FILTER (month = DATE '2024-08-01') AS m2024_08,
       sum(balance) FILTER (month = DATE '2024-09-01') AS m2024_09,
       sum(balance) FILTER (month = DATE '2024-10-01') AS m2024_10,
       sum(balance) FILTER (month = DATE '2024-11-01') AS m2024_11,
       sum(balance) FILTER (month = DATE '2024-12-01') AS m2024_12,
       sum(balance) FILTER (month = DATE '2025-01-01') AS m2025_01,
       sum(balance) FILTER (month = DATE '2025-02-01') AS m2025_02,
       sum(balance) FILTER (month = DATE '2025-03-01') AS m2025_03,
       sum(balance) FILTER (month = DATE '2025-04-01') AS m2025_04,
       sum(balance) FILTER (month = DATE '2025-05-01') AS m2025_05,
       sum(balance) FILTER (month = DATE '2025-06-01') AS m2025_06,
       sum(balance) FILTER (month = DATE '2025-07-01') AS m2025_07,
       sum(balance) FILTER (month = DATE '2025-08-01') AS m2025_08,
       sum(balance) FILTER (month = DATE '2025-09-01') AS m2025_09,
       sum(balance) FILTER (month = DATE '2025-10-01') AS m2025_10,
       sum(balance) FILTER (month = DATE '2025-11-01') AS m2025_11,
       sum(balance) FILTER (month = DATE '2025-12-01') AS m2025_12,
       sum(balance) FILTER (month = DATE '2026-01-01') AS m2026_01,
       sum(balance) FILTER (month = DATE '2026-02-01') AS m2026_02,
       sum(balance) FILTER (month = DATE '2026-03-01') AS m2026_03,
       sum(balance) FILTER (month = DATE '2026-04-01') AS m2026_04,
       sum(balance) FILTER (month = DATE '2026-05-01') AS m2026_05,
       sum(balance) FILTER (month = DATE '2026-06-01') AS m2026_06,
       sum(balance) FILTER (month = DATE '2026-07-01') AS m2026_07,
       sum(balance) FILTER (month = DATE '2026-08-01') AS m2026_08,
       sum(balance) FILTER (month = DATE '2026-09-01') AS m2026_09,
       sum(balance) FILTER (month = DATE '2026-10-01') AS m2026_10,
       sum(balance) FILTER (month = DATE '2026-11-01') AS m2026_11,
       sum(balance) FILTER (month = DATE '2026-12-01') AS m2026_12,
       sum(balance) FILTER (month IS NULL OR month < DATE '2024-01-01' OR month > DATE '2026-12-01') AS other
FROM rows GROUP BY ALL
