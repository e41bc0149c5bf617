-- Storing and scanning daily files changes no value.
SELECT * EXCLUDE (source_row) REPLACE (
    CAST(to_json(final_error_codes) AS VARCHAR) AS final_error_codes,
    CAST(to_json(sender_error_codes) AS VARCHAR) AS sender_error_codes,
    CAST(to_json(intermediate_error_codes) AS VARCHAR) AS intermediate_error_codes
)
FROM transfers
