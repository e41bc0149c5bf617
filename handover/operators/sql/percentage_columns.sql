-- Integration counts per requesting practice, each with its percentage.
WITH totals AS (
    SELECT
        requesting_practice_ods_code,
        count(conversation_id) AS transfers_received,
        count(*) FILTER (status = 'Integrated on time' AND sla_duration <= 259200)
            AS integrated_within_3_days,
        count(*) FILTER (status = 'Integrated on time' AND sla_duration BETWEEN 259201 AND 691200)
            AS integrated_within_8_days,
        count(*) FILTER (failure_reason IN ('Integrated late', 'Transferred, not integrated'))
            AS not_integrated_within_8_days,
        count(*) FILTER (failure_reason = 'Integrated late') AS integrated_late,
        count(*) FILTER (failure_reason = 'Transferred, not integrated')
            AS not_integrated_within_14_days
    FROM transfers
    WHERE status IN ('Integrated on time', 'Process failure')
    GROUP BY ALL
)
SELECT
    requesting_practice_ods_code,
    transfers_received,
    integrated_within_3_days,
    integrated_within_3_days / nullif(transfers_received, 0) * 100
        AS integrated_within_3_days_pct,
    integrated_within_8_days,
    integrated_within_8_days / nullif(transfers_received, 0) * 100
        AS integrated_within_8_days_pct,
    not_integrated_within_8_days,
    not_integrated_within_8_days / nullif(transfers_received, 0) * 100
        AS not_integrated_within_8_days_pct,
    integrated_late,
    integrated_late / nullif(transfers_received, 0) * 100 AS integrated_late_pct,
    not_integrated_within_14_days,
    not_integrated_within_14_days / nullif(transfers_received, 0) * 100
        AS not_integrated_within_14_days_pct
FROM totals
