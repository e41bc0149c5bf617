-- What each day's latest delivery adds, drops or changes.
WITH redelivered AS (
    SELECT * EXCLUDE (delivered_at)
    FROM redelivered_transfers
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_date)
),
old_file AS (
    SELECT *
    FROM transfers
    WHERE conversation_id <> '' AND file_date IN (SELECT file_date FROM redelivered)
    QUALIFY row_number() OVER (
        PARTITION BY file_date, conversation_id ORDER BY source_row DESC
    ) = 1
),
new_file AS (
    SELECT *
    FROM redelivered
    WHERE conversation_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY file_date, conversation_id ORDER BY source_row DESC
    ) = 1
)
SELECT
    file_date,
    conversation_id,
    CASE
        WHEN old_file.source_row IS NULL THEN 'added'
        WHEN new_file.source_row IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    old_file.status AS old_status,
    new_file.status AS new_status,
    old_file.failure_reason AS old_failure_reason,
    new_file.failure_reason AS new_failure_reason,
    old_file.sla_duration AS old_sla_duration,
    new_file.sla_duration AS new_sla_duration
FROM old_file FULL JOIN new_file USING (file_date, conversation_id)
WHERE change_kind <> 'changed'
    OR old_status IS DISTINCT FROM new_status
    OR old_failure_reason IS DISTINCT FROM new_failure_reason
    OR old_sla_duration IS DISTINCT FROM new_sla_duration
