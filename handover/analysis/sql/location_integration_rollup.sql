-- Monthly integration counts at three tiers.
WITH received AS (
    SELECT
        *,
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        requesting_practice_sicbl_ods_code AS location_code,
        requesting_practice_ods_code AS practice_code
    FROM transfers
    WHERE status IN ('Integrated on time', 'Process failure')
)
SELECT
    month_start,
    CASE grouping(location_code, practice_code)
        WHEN 0 THEN 'practice' WHEN 1 THEN 'location' ELSE 'national' END AS tier,
    location_code,
    practice_code,
    count(conversation_id) AS transfers_received,
    count(*) FILTER (status = 'Integrated on time' AND sla_duration <= 259200)
        AS integrated_within_3_days,
    count(*) FILTER (status = 'Integrated on time' AND sla_duration BETWEEN 259201 AND 691200)
        AS integrated_within_8_days,
    count(*) FILTER (failure_reason = 'Integrated late') AS integrated_late,
    count(*) FILTER (failure_reason = 'Transferred, not integrated')
        AS not_integrated_within_14_days,
    (integrated_late + not_integrated_within_14_days) / nullif(transfers_received, 0) * 100
        AS not_integrated_within_8_days_pct
FROM received
GROUP BY month_start, ROLLUP (location_code, practice_code)
