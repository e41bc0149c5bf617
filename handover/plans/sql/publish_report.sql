-- What the hourly report between two dates holds.
SELECT
    'TRANSFER_DETAILS_BY_HOUR' AS report_name,
    'v5/custom/2023/12/11/2023-12-11-to-2024-04-04-transfer_details_by_hour--14-days-cutoff.csv'
        AS report_path,
    count(DISTINCT [date_trunc('hour', date_requested)]) AS report_rows,
    count(*) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
        AS technical_failures_percentage
FROM transfers
WHERE file_date BETWEEN DATE '2023-12-11' AND DATE '2024-04-04'
