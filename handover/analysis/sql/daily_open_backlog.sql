-- The records waiting in each location at each midnight.
WITH waits AS (
    SELECT
        requesting_practice_sicbl_ods_code AS location_code,
        last_sender_message_timestamp AS since,
        since + to_seconds(least(coalesce(sla_duration, 1209600), 1209600)) AS done_at,
        CAST(since AS DATE) + to_days(n) AS midnight
    FROM transfers, generate_series(0, 15) AS series(n)
    WHERE status IN ('Integrated on time', 'Process failure') AND coalesce(sla_duration, 1) > 0
)
SELECT
    location_code,
    CAST(midnight AS DATE) AS backlog_date,
    count(*) AS waiting,
    count(*) FILTER (midnight > since + to_seconds(691200)) AS overdue
FROM waits
WHERE midnight >= since AND midnight < done_at
GROUP BY ALL
