-- Each technical failure outcome's share of all technical failures.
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
    CASE WHEN status = 'Technical failure' THEN
        number_of_transfers
            / nullif(sum(number_of_transfers) OVER (PARTITION BY status), 0) * 100
    END AS pct_of_technical_failures
FROM outcomes
