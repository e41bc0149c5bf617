-- The service band of each duration.
SELECT
    source_row,
    sla_duration,
    CASE
        WHEN sla_duration <= 259200 THEN 'WITHIN_3_DAYS'
        WHEN sla_duration <= 691200 THEN 'WITHIN_8_DAYS'
        WHEN sla_duration > 691200 THEN 'BEYOND_8_DAYS'
    END AS sla_band
FROM transfers
