-- The technical and unclassified failures.
SELECT * REPLACE (
    CAST(to_json(final_error_codes) AS VARCHAR) AS final_error_codes,
    CAST(to_json(sender_error_codes) AS VARCHAR) AS sender_error_codes,
    CAST(to_json(intermediate_error_codes) AS VARCHAR) AS intermediate_error_codes
)
FROM transfers
WHERE status IN ('Technical failure', 'Unclassified failure')
