-- Daily and trailing failure percentages per pathway.
WITH daily AS (
    SELECT
        requesting_supplier, sending_supplier, file_date,
        count(*) AS transfer_count,
        count(*) FILTER (status = 'Technical failure') AS technical_failures
    FROM transfers
    GROUP BY ALL
)
SELECT
    *,
    technical_failures / transfer_count * 100 AS failure_pct,
    sum(technical_failures) OVER last_7 / sum(transfer_count) OVER last_7 * 100
        AS failure_pct_7_days,
    sum(technical_failures) OVER last_28 / sum(transfer_count) OVER last_28 * 100
        AS failure_pct_28_days
FROM daily
WINDOW
    last_7 AS (
        PARTITION BY requesting_supplier, sending_supplier ORDER BY file_date
        RANGE INTERVAL 6 DAYS PRECEDING
    ),
    last_28 AS (
        PARTITION BY requesting_supplier, sending_supplier ORDER BY file_date
        RANGE INTERVAL 27 DAYS PRECEDING
    )
