-- Early against settled failure percentages.
WITH early AS (
    SELECT
        cutoff_days, file_date, sending_supplier,
        count(*) AS early_count,
        count(*) FILTER (status = 'Technical failure') / count(*) * 100 AS early_failure_pct
    FROM early_transfers
    GROUP BY ALL
),
settled AS (
    SELECT
        file_date, sending_supplier,
        count(*) AS settled_count,
        count(*) FILTER (status = 'Technical failure') / count(*) * 100 AS settled_failure_pct
    FROM transfers
    GROUP BY ALL
)
SELECT
    early.*,
    coalesce(settled_count, 0) AS settled_count,
    settled_failure_pct,
    early_failure_pct - settled_failure_pct AS drift_points
FROM early
LEFT JOIN settled ON early.file_date = settled.file_date
    AND early.sending_supplier IS NOT DISTINCT FROM settled.sending_supplier
