-- Every entry of every code list with its description.
WITH entries AS (
    SELECT source_row, 'final' AS stage,
        unnest(final_error_codes) AS code
    FROM transfers
    UNION ALL
    SELECT source_row, 'sender' AS stage,
        unnest(sender_error_codes) AS code
    FROM transfers
    UNION ALL
    SELECT source_row, 'intermediate' AS stage,
        unnest(intermediate_error_codes) AS code
    FROM transfers
)
SELECT
    entries.*,
    CASE WHEN code IS NOT NULL THEN coalesce(description, 'Unknown error code') END AS description,
    error_codes.description IS NOT NULL AS is_known
FROM entries LEFT JOIN error_codes USING (code)
