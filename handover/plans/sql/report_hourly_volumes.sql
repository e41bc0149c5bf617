-- The hourly report on all settled transfers.
WITH report AS (
    SELECT
        strftime(date_requested, '%Y-%m-%d %H:00') AS date_time,
        count(conversation_id) AS total_transfers,
        count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
        count(*) FILTER (status = 'Unclassified failure') AS total_unclassified_failures
    FROM transfers
    GROUP BY ALL
)
SELECT
    date_time AS "Date/Time",
    total_transfers AS "Total number of transfers",
    total_technical_failures AS "Total technical failures",
    total_unclassified_failures AS "Total unclassified failures"
FROM report
