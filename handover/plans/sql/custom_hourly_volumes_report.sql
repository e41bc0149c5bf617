-- Hourly volumes in the files between two dates.
SELECT
    strftime(date_requested, '%Y-%m-%d %H:00') AS date_time,
    count(conversation_id) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    count(*) FILTER (status = 'Unclassified failure') AS total_unclassified_failures
FROM transfers
WHERE file_date BETWEEN DATE '2023-12-11' AND DATE '2024-04-04'
GROUP BY ALL
