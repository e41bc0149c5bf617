-- Each day's hourly report on its latest delivery.
WITH redelivered AS (
    SELECT * EXCLUDE (delivered_at)
    FROM redelivered_transfers
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_date)
),
current_rows AS (
    SELECT *, true AS republished FROM redelivered
    UNION ALL
    SELECT *, false FROM transfers WHERE file_date NOT IN (SELECT file_date FROM redelivered)
),
hours AS (
    SELECT
        republished,
        file_date,
        strftime(date_requested, '%Y-%m-%d %H:00') AS date_time,
        count(conversation_id) AS total_transfers,
        count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
        count(*) FILTER (status = 'Unclassified failure') AS total_unclassified_failures
    FROM current_rows
    GROUP BY ALL
)
SELECT * EXCLUDE (republished), republished FROM hours
