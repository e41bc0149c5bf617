-- The pathway report on all settled transfers.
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
),
report AS (
    SELECT
        *,
        number_of_transfers / nullif(sum(number_of_transfers) OVER (), 0) * 100 AS pct_of_transfers,
        CASE WHEN status = 'Technical failure' THEN
            number_of_transfers
                / nullif(sum(number_of_transfers) OVER (PARTITION BY status), 0) * 100
        END AS pct_of_technical_failures,
        number_of_transfers / nullif(sum(number_of_transfers) OVER (
            PARTITION BY requesting_supplier, sending_supplier
        ), 0) * 100 AS pct_of_supplier_pathway
    FROM outcomes
)
SELECT
    requesting_supplier AS "requesting supplier",
    sending_supplier AS "sending supplier",
    status,
    failure_reason AS "failure reason",
    unique_final_errors AS "unique final errors",
    unique_sender_errors AS "unique sender errors",
    unique_intermediate_errors AS "unique intermediate errors",
    number_of_transfers AS "number of transfers",
    pct_of_transfers AS "% of transfers",
    pct_of_technical_failures AS "% of technical failures",
    pct_of_supplier_pathway AS "% of supplier pathway"
FROM report
