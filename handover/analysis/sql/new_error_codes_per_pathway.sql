-- Codes that a pathway has shown only in the last 14 days.
WITH entries AS (
    SELECT
        *,
        file_date >= (SELECT max(file_date) - 13 FROM transfers) AS is_recent,
        unnest(list_distinct(
            list_concat(final_error_codes, sender_error_codes, intermediate_error_codes)
        )) AS code
    FROM transfers
)
SELECT
    requesting_supplier, sending_supplier, code,
    coalesce(description, 'Unknown error code') AS description,
    min(file_date) AS first_seen,
    count(*) AS transfer_count,
    count(DISTINCT sending_practice_ods_code) AS sending_practices
FROM entries LEFT JOIN error_codes USING (code)
GROUP BY requesting_supplier, sending_supplier, code, error_codes.description
HAVING bool_and(is_recent)
