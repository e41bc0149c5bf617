-- The best-informed row of each conversation.
WITH views AS (
    SELECT false AS settled, * FROM early_transfers
    UNION ALL BY NAME
    SELECT true AS settled, 14 AS cutoff_days, * FROM transfers
)
SELECT
    conversation_id, settled, cutoff_days, file_date, date_requested, requesting_practice_ods_code,
    status, failure_reason, sla_duration
FROM views
WHERE conversation_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY conversation_id
    ORDER BY settled DESC, cutoff_days DESC, file_date DESC, source_row DESC
) = 1
