-- A full recount of the monthly totals over each day's latest delivery.
WITH redelivered AS (
    SELECT * EXCLUDE (delivered_at)
    FROM redelivered_transfers
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_date)
),
current_rows AS (
    SELECT *, true AS republished FROM redelivered
    UNION ALL
    SELECT *, false FROM transfers WHERE file_date NOT IN (SELECT file_date FROM redelivered)
),
totals AS (
    SELECT
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        requesting_supplier, sending_supplier, status,
        count(conversation_id) AS number_of_transfers
    FROM current_rows
    GROUP BY ALL
)
SELECT
    *,
    number_of_transfers / nullif(sum(number_of_transfers) OVER (
        PARTITION BY month_start, requesting_supplier, sending_supplier
    ), 0) * 100 AS pct_of_supplier_pathway
FROM totals
