-- The integration report on all settled transfers.
WITH totals AS (
    SELECT
        first(requesting_practice_sicbl_name ORDER BY file_date, source_row) AS location_name,
        first(requesting_practice_sicbl_ods_code ORDER BY file_date, source_row) AS location_code,
        first(requesting_practice_name ORDER BY file_date, source_row) AS practice_name,
        requesting_practice_ods_code AS practice_code,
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
    GROUP BY requesting_practice_ods_code
),
report AS (
    SELECT
        location_name, location_code, practice_name, practice_code,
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
)
SELECT
    location_name AS "Sub ICB Location name",
    location_code AS "Sub ICB Location ODS",
    practice_name AS "Requesting practice name",
    practice_code AS "Requesting practice ODS",
    transfers_received AS "GP2GP Transfers received",
    integrated_within_3_days AS "Integrated within 3 days",
    integrated_within_3_days_pct AS "Integrated within 3 days - %",
    integrated_within_8_days AS "Integrated within 8 days",
    integrated_within_8_days_pct AS "Integrated within 8 days - %",
    not_integrated_within_8_days
        AS "Not integrated within 8 days (integrated late + not integrated)",
    not_integrated_within_8_days_pct
        AS "Not integrated within 8 days (integrated late + not integrated) - %",
    integrated_late AS "Integrated late",
    integrated_late_pct AS "Integrated late - %",
    not_integrated_within_14_days AS "Not integrated within 14 days",
    not_integrated_within_14_days_pct AS "Not integrated within 14 days - %"
FROM report
