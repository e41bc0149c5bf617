-- The monthly figures behind the differences between report totals.
WITH judged AS (
    SELECT
        *,
        status IN ('Technical failure', 'Unclassified failure') AS is_failed,
        status IN ('Integrated on time', 'Process failure') AS is_received,
        (status = 'Integrated on time' AND sla_duration <= 691200) IS TRUE AS on_time,
        (failure_reason IN ('Integrated late', 'Transferred, not integrated')) IS TRUE AS missed
    FROM transfers
)
SELECT
    CAST(date_trunc('month', file_date) AS DATE) AS month_start,
    count(*) AS row_count,
    count(*) - count(conversation_id) AS rows_without_id,
    count(*) FILTER (is_failed) AS listed_failures,
    count(*) FILTER (is_received) AS received,
    count(*) FILTER ((is_failed OR is_received) IS NOT TRUE) AS unknown_status,
    count(*) FILTER (is_received AND NOT on_time AND NOT missed) AS received_in_no_bucket,
    count(*) FILTER (is_received AND on_time AND missed) AS received_in_two_buckets
FROM judged
GROUP BY ALL
