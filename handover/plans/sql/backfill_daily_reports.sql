-- What each day's hourly report holds, days without rows included.
WITH days AS (
    SELECT CAST(day AS DATE) AS report_date
    FROM generate_series(DATE '2023-12-07', DATE '2024-04-07', INTERVAL 1 DAY) AS series(day)
)
SELECT
    report_date,
    strftime(report_date, 'v5/1-days/%Y/%m/%d/%Y-%m-%d-to-%Y-%m-%d')
        || '-transfer_details_by_hour--14-days-cutoff.csv' AS report_path,
    count(DISTINCT [date_trunc('hour', date_requested)]) FILTER (source_row IS NOT NULL)
        AS report_rows,
    count(source_row) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
        AS technical_failures_percentage
FROM days LEFT JOIN transfers ON file_date = report_date
GROUP BY report_date
