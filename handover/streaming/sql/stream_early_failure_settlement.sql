-- Each early technical failure with each settled row within 14 days.
SELECT
    early.source_row AS early_source_row,
    settled.source_row AS settled_source_row,
    conversation_id,
    early.cutoff_days,
    early.failure_reason AS early_reason,
    settled.status AS settled_status,
    settled.failure_reason AS settled_reason,
    settled.status IS NOT DISTINCT FROM 'Technical failure' AS confirmed
FROM early_transfers AS early JOIN transfers AS settled USING (conversation_id)
WHERE early.status = 'Technical failure' AND conversation_id <> ''
    AND abs(early.file_date - settled.file_date) <= 14
