-- The ways of missing the 8-day target.
SELECT
    source_row,
    failure_reason,
    if(failure_reason IN ('Integrated late', 'Transferred, not integrated'), 1, 0)
        AS not_integrated_within_8_days,
    if(failure_reason = 'Integrated late', 1, 0) AS integrated_late,
    if(failure_reason = 'Transferred, not integrated', 1, 0) AS not_integrated_within_14_days
FROM transfers
