-- Each sending supplier's 168 hours of the week.
WITH hourly AS (
    SELECT
        sending_supplier,
        date_trunc('hour', date_requested) AS hour_start,
        count(*) AS row_count,
        count(*) FILTER (status = 'Technical failure') AS failures
    FROM transfers
    WHERE date_requested IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT DISTINCT
        sending_supplier,
        CAST(n // 24 + 1 AS INTEGER) AS weekday_no,
        CAST(n % 24 AS INTEGER) AS hour_no
    FROM hourly, range(168) AS series(n)
)
SELECT
    slots.*,
    CAST(coalesce(sum(row_count), 0) AS BIGINT) AS transfer_count,
    CAST(coalesce(sum(failures), 0) AS BIGINT) AS technical_failures,
    sum(failures) / sum(row_count) * 100 AS failure_pct,
    coalesce(max(row_count), 0) AS peak_count,
    first(CAST(hour_start AS DATE) ORDER BY row_count DESC, hour_start) AS peak_date
FROM slots
LEFT JOIN hourly ON hourly.sending_supplier IS NOT DISTINCT FROM slots.sending_supplier
    AND isodow(hour_start) = weekday_no AND hour(hour_start) = hour_no
GROUP BY ALL
