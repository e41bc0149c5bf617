-- Each problem of each transfer.
WITH unlisted AS (
    SELECT source_row
    FROM transfers,
        unnest(list_concat(final_error_codes, sender_error_codes, intermediate_error_codes))
            AS entry(code)
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM error_codes)
),
judged AS (
    SELECT *, unnest([
        CASE WHEN coalesce(conversation_id, '') = '' THEN 'missing_id' END,
        CASE WHEN date_requested IS NULL THEN 'missing_time' END,
        CASE WHEN coalesce(requesting_practice_ods_code, '') = '' THEN 'missing_practice' END,
        CASE WHEN coalesce(status, '') NOT IN (
            'Integrated on time', 'Process failure', 'Technical failure', 'Unclassified failure'
        ) THEN 'unknown_status' END,
        CASE WHEN status = 'Integrated on time'
            AND (failure_reason IS NOT NULL OR sla_duration IS NULL OR sla_duration > 691200)
            THEN 'on_time_conflict' END,
        CASE WHEN sla_duration < 0 OR last_sender_message_timestamp < date_requested
            THEN 'negative_time' END,
        CASE WHEN final_error_codes IS NULL OR sender_error_codes IS NULL
            OR intermediate_error_codes IS NULL THEN 'null_code_list' END,
        CASE WHEN source_row IN (SELECT source_row FROM unlisted) THEN 'unknown_code' END
    ]) AS problem
    FROM transfers
)
SELECT source_row, problem, file_date, conversation_id FROM judged WHERE problem IS NOT NULL
