-- All transfers under the headings of the failure list.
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
    sending_practice_asid AS "sending practice ASID",
    sending_supplier AS "sending supplier",
    sending_practice_ods_code AS "sending practice ODS code",
    sending_practice_sicbl_ods_code AS "sending practice Sub ICB Location ODS code",
    requesting_practice_asid AS "requesting practice ASID",
    requesting_supplier AS "requesting supplier",
    requesting_practice_ods_code AS "requesting practice ODS code",
    requesting_practice_sicbl_ods_code AS "requesting practice Sub ICB Location ODS code",
    conversation_id AS "conversation ID",
    date_requested AS "date requested",
    status,
    failure_reason AS "failure reason",
    unique_final_errors AS "unique final errors",
    unique_sender_errors AS "unique sender errors",
    unique_intermediate_errors AS "unique intermediate errors"
FROM labelled
