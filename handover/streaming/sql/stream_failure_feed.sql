-- Each distinct failure once.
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
    WHERE status IN ('Technical failure', 'Unclassified failure')
)
SELECT DISTINCT
    conversation_id, date_requested, requesting_supplier, sending_supplier,
    requesting_practice_ods_code, sending_practice_ods_code, status, failure_reason,
    unique_final_errors, unique_sender_errors, unique_intermediate_errors
FROM labelled
