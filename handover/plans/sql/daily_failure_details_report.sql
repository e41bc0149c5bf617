-- The failures of the 28 days that are 3 days old by 2024-04-22.
WITH wording AS (
    SELECT map(list(code), list(description)) AS descriptions FROM error_codes
),
labelled AS (
    SELECT
        early_transfers.*,
        array_to_string(list_transform(
            list_sort(list_distinct(COLUMNS('(.*)_error_codes'))),
            lambda code: code || ' - ' || coalesce(descriptions[code], 'Unknown error code')
        ), ', ') AS "unique_\1_errors"
    FROM early_transfers, wording
    WHERE cutoff_days = 3 AND file_date BETWEEN DATE '2024-03-22' AND DATE '2024-04-18'
)
SELECT
    sending_practice_asid,
    sending_supplier,
    sending_practice_ods_code,
    sending_practice_sicbl_ods_code,
    requesting_practice_asid,
    requesting_supplier,
    requesting_practice_ods_code,
    requesting_practice_sicbl_ods_code,
    conversation_id,
    date_requested,
    status,
    failure_reason,
    unique_final_errors,
    unique_sender_errors,
    unique_intermediate_errors
FROM labelled
WHERE status IN ('Technical failure', 'Unclassified failure')
