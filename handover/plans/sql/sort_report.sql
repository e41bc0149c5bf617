-- The outcome counts, numbered in their published order.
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
),
outcomes AS (
    SELECT
        requesting_supplier, sending_supplier, status, failure_reason,
        unique_final_errors, unique_sender_errors, unique_intermediate_errors,
        count(conversation_id) AS number_of_transfers
    FROM labelled
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        ORDER BY number_of_transfers DESC, requesting_supplier NULLS FIRST,
            sending_supplier NULLS FIRST, status NULLS FIRST, failure_reason NULLS FIRST,
            unique_final_errors NULLS FIRST, unique_sender_errors NULLS FIRST,
            unique_intermediate_errors NULLS FIRST
    ) AS line_no
FROM outcomes
