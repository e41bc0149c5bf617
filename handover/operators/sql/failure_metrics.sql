-- The run metrics of all transfers.
SELECT
    count(*) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
        AS technical_failures_percentage
FROM transfers
