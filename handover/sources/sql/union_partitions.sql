-- All data sets as one table.
WITH stacked AS (
    SELECT * FROM early_transfers WHERE cutoff_days <> 14
    UNION ALL BY NAME
    SELECT 14 AS cutoff_days, * FROM transfers
)
SELECT * REPLACE (
    CAST(to_json(final_error_codes) AS VARCHAR) AS final_error_codes,
    CAST(to_json(sender_error_codes) AS VARCHAR) AS sender_error_codes,
    CAST(to_json(intermediate_error_codes) AS VARCHAR) AS intermediate_error_codes
)
FROM stacked
