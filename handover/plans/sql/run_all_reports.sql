-- What the four reports on the 3 months before 2024-04-22 hold.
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
),
sizes AS (
    SELECT 'TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY' AS report_name, count(*) AS report_rows
    FROM outcomes
    UNION ALL
    SELECT 'TRANSFER_LEVEL_TECHNICAL_FAILURES', count(*)
    FROM labelled WHERE status IN ('Technical failure', 'Unclassified failure')
    UNION ALL
    SELECT 'SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES',
        count(DISTINCT [requesting_practice_ods_code])
    FROM labelled WHERE status IN ('Integrated on time', 'Process failure')
    UNION ALL
    SELECT 'TRANSFER_DETAILS_BY_HOUR', count(DISTINCT [date_trunc('hour', date_requested)])
    FROM labelled
),
metrics AS (
    SELECT
        count(*) AS total_transfers,
        count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
        CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
            AS technical_failures_percentage
    FROM labelled
)
SELECT
    report_name,
    'v5/3-months/2024/01/01/2024-01-01-to-2024-03-31-' || lower(report_name)
        || '--14-days-cutoff.csv' AS report_path,
    report_rows,
    metrics.*
FROM sizes, metrics
