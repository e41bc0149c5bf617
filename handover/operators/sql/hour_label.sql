-- The hour of each request as text.
SELECT
    source_row,
    date_requested,
    strftime(date_requested, '%Y-%m-%d %H:00') AS date_time
FROM transfers
