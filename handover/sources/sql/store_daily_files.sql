-- A summary of each stored day.
WITH stored AS (
    SELECT * FROM early_transfers WHERE cutoff_days <> 14
    UNION ALL BY NAME
    SELECT 14 AS cutoff_days, * FROM transfers
)
SELECT
    cutoff_days,
    file_date,
    'v11/cutoff-' || cutoff_days || strftime(file_date, '/%Y/%m/%d/%Y-%m-%d-transfers.parquet')
        AS object_key,
    count(*) AS row_count,
    CAST(sum(count(*)) OVER (PARTITION BY cutoff_days ORDER BY file_date) - count(*) AS BIGINT)
        AS rows_before,
    first(conversation_id ORDER BY source_row) AS first_conversation_id,
    last(conversation_id ORDER BY source_row) AS last_conversation_id,
    max(sla_duration) AS max_sla_duration,
    max(date_requested) AS latest_requested,
    CAST(sum(coalesce(
        len(list_concat(final_error_codes, sender_error_codes, intermediate_error_codes)), 0
    )) AS BIGINT) AS code_entries
FROM stored
GROUP BY cutoff_days, file_date
