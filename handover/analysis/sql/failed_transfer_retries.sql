-- The next request between the same systems within 48 hours of each technical failure.
SELECT
    failure.source_row,
    failure.conversation_id,
    failure.date_requested,
    retry.source_row AS retry_source_row,
    retry.status AS retry_status,
    (epoch_us(retry.date_requested) - epoch_us(failure.date_requested)) / 1e6 AS gap_seconds
FROM (SELECT * FROM transfers WHERE status = 'Technical failure') AS failure
LEFT JOIN transfers AS retry ON retry.requesting_practice_asid = failure.requesting_practice_asid
    AND retry.sending_practice_asid = failure.sending_practice_asid
    AND retry.date_requested > failure.date_requested
    AND retry.date_requested <= failure.date_requested + INTERVAL 48 HOURS
QUALIFY row_number() OVER (
    PARTITION BY failure.source_row ORDER BY retry.date_requested, retry.source_row
) = 1
