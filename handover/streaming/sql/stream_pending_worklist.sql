-- The conversations whose best-informed row awaits integration.
WITH views AS (
    SELECT false AS settled, * FROM early_transfers
    UNION ALL BY NAME
    SELECT true AS settled, 14 AS cutoff_days, * FROM transfers
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY conversation_id) AS observations
    FROM views
    WHERE conversation_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY conversation_id
        ORDER BY settled DESC, cutoff_days DESC, file_date DESC, source_row DESC
    ) = 1
)
SELECT conversation_id, date_requested, requesting_practice_ods_code, cutoff_days, observations
FROM best
WHERE status = 'Process failure' AND failure_reason = 'Transferred, not integrated'
