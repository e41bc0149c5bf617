-- A flag for each kind of failure.
SELECT
    source_row,
    status,
    status = 'Technical failure' AS is_technical_failure,
    status = 'Unclassified failure' AS is_unclassified_failure
FROM transfers
