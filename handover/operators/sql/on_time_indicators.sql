-- The two disjoint ways of being on time.
SELECT
    source_row,
    status,
    sla_duration,
    if(status = 'Integrated on time' AND sla_duration <= 259200, 1, 0)
        AS integrated_within_3_days,
    if(status = 'Integrated on time' AND sla_duration BETWEEN 259201 AND 691200, 1, 0)
        AS integrated_within_8_days
FROM transfers
