-- Six-hour windows in which a pathway failed often.
WITH windows AS (
    SELECT
        requesting_supplier, sending_supplier,
        date_trunc('hour', date_requested) - to_hours(n) AS window_start,
        date_trunc('hour', date_requested) + to_hours(6 - n) AS window_end,
        count(*) AS transfer_count,
        count(*) FILTER (status = 'Technical failure') AS technical_failures
    FROM transfers, range(6) AS series(n)
    WHERE date_requested IS NOT NULL
    GROUP BY ALL
)
SELECT *, technical_failures / transfer_count * 100 AS failure_pct
FROM windows
WHERE technical_failures >= 2 AND technical_failures * 4 >= transfer_count
