-- Every value that the reports derive from a transfer.
WITH wording AS (
    SELECT map(list(code), list(description)) AS descriptions FROM error_codes
),
labelled AS (
    SELECT
        transfers.*,
        array_to_string(list_transform(
            list_sort(list_distinct(COLUMNS('(.*)_error_codes'))),
            lambda code: code || ' - ' || coalesce(descriptions[code], 'Unknown error code')
        ), ', ') AS "unique_\1_errors"
    FROM transfers, wording
)
SELECT
    source_row,
    file_date,
    conversation_id,
    strftime(date_requested, '%Y-%m-%d %H:00') AS date_time,
    status = 'Technical failure' AS is_technical_failure,
    status = 'Unclassified failure' AS is_unclassified_failure,
    CASE
        WHEN sla_duration <= 259200 THEN 'WITHIN_3_DAYS'
        WHEN sla_duration <= 691200 THEN 'WITHIN_8_DAYS'
        WHEN sla_duration > 691200 THEN 'BEYOND_8_DAYS'
    END AS sla_band,
    if(status = 'Integrated on time' AND sla_duration <= 259200, 1, 0)
        AS integrated_within_3_days,
    if(status = 'Integrated on time' AND sla_duration BETWEEN 259201 AND 691200, 1, 0)
        AS integrated_within_8_days,
    if(failure_reason IN ('Integrated late', 'Transferred, not integrated'), 1, 0)
        AS not_integrated_within_8_days,
    if(failure_reason = 'Integrated late', 1, 0) AS integrated_late,
    if(failure_reason = 'Transferred, not integrated', 1, 0) AS not_integrated_within_14_days,
    unique_final_errors, unique_sender_errors, unique_intermediate_errors
FROM labelled
