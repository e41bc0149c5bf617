-- The files between two dates.
SELECT * REPLACE (
    CAST(to_json(final_error_codes) AS VARCHAR) AS final_error_codes,
    CAST(to_json(sender_error_codes) AS VARCHAR) AS sender_error_codes,
    CAST(to_json(intermediate_error_codes) AS VARCHAR) AS intermediate_error_codes
)
FROM transfers
WHERE file_date BETWEEN DATE '2023-12-11' AND DATE '2024-04-04'
