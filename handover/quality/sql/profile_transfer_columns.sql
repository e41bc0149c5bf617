-- Monthly figures for each text column.
WITH texts AS (
    SELECT
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        conversation_id, status, failure_reason, COLUMNS('^(requesting|sending)_')
    FROM transfers
)
SELECT
    month_start,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
GROUP BY ALL
