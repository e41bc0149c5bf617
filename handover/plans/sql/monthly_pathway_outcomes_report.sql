-- Ranked pathway outcomes for the 3 months before 2024-04-22.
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
    WHERE file_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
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
    number_of_transfers / nullif(sum(number_of_transfers) OVER (), 0) * 100 AS pct_of_transfers,
    CASE WHEN status = 'Technical failure' THEN
        number_of_transfers
            / nullif(sum(number_of_transfers) OVER (PARTITION BY status), 0) * 100
    END AS pct_of_technical_failures,
    number_of_transfers / nullif(sum(number_of_transfers) OVER (
        PARTITION BY requesting_supplier, sending_supplier
    ), 0) * 100 AS pct_of_supplier_pathway,
    rank() OVER (
        ORDER BY number_of_transfers DESC, requesting_supplier NULLS FIRST,
            sending_supplier NULLS FIRST, status NULLS FIRST
    ) AS sort_rank
FROM outcomes
