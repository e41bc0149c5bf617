-- Months in which a practice's main supplier changed.
WITH taken AS (
    SELECT
        requesting_practice_ods_code AS practice_code,
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        requesting_supplier,
        status,
        count(*) OVER (PARTITION BY practice_code, month_start, requesting_supplier) AS uses
    FROM transfers
    WHERE practice_code IS NOT NULL AND requesting_supplier <> ''
),
monthly AS (
    SELECT
        practice_code,
        month_start,
        first(requesting_supplier ORDER BY uses DESC, requesting_supplier) AS supplier,
        count(*) AS row_count,
        count(*) FILTER (status = 'Technical failure') / count(*) * 100 AS failure_pct
    FROM taken
    GROUP BY practice_code, month_start
)
SELECT
    practice_code,
    month_start,
    lag(month_start) OVER by_month AS previous_month,
    lag(supplier) OVER by_month AS old_supplier,
    supplier AS new_supplier,
    lag(row_count) OVER by_month AS rows_before,
    row_count AS rows_after,
    lag(failure_pct) OVER by_month AS failure_pct_before,
    failure_pct AS failure_pct_after
FROM monthly
WINDOW by_month AS (PARTITION BY practice_code ORDER BY month_start)
QUALIFY old_supplier <> new_supplier
