-- The metrics of each closed request day, over the rows that came in time.
SELECT
    CAST(date_requested AS DATE) AS request_date,
    count(*) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
        AS technical_failures_percentage
FROM transfers
WHERE file_date - request_date <= 14 AND (SELECT max(file_date) FROM transfers) - request_date > 14
GROUP BY request_date
