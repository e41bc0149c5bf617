-- Each error code per stage.
WITH entries AS (
    SELECT source_row, file_date, status, 'final' AS stage,
        unnest(final_error_codes) AS code
    FROM transfers
    UNION ALL
    SELECT source_row, file_date, status, 'sender' AS stage,
        unnest(sender_error_codes) AS code
    FROM transfers
    UNION ALL
    SELECT source_row, file_date, status, 'intermediate' AS stage,
        unnest(intermediate_error_codes) AS code
    FROM transfers
)
SELECT
    stage,
    code,
    coalesce(any_value(description), 'Unknown error code') AS description,
    count(error_codes.description) > 0 AS is_known,
    count(*) AS occurrences,
    count(DISTINCT source_row) AS transfer_count,
    count(DISTINCT source_row) FILTER (status = 'Technical failure') AS technical_failures,
    technical_failures / (
        SELECT nullif(count(*), 0) FROM transfers WHERE status = 'Technical failure'
    ) * 100 AS pct_of_technical_failures,
    min(file_date) AS first_seen
FROM entries LEFT JOIN error_codes USING (code)
WHERE code IS NOT NULL
GROUP BY stage, code
