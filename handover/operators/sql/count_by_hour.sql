-- Transfers and failures per hour of request.
SELECT
    strftime(date_requested, '%Y-%m-%d %H:00') AS date_time,
    count(conversation_id) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    count(*) FILTER (status = 'Unclassified failure') AS total_unclassified_failures
FROM transfers
GROUP BY ALL
