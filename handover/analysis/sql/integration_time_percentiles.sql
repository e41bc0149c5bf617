-- Nearest-rank percentiles of each practice's integration time.
WITH placed AS (
    SELECT
        requesting_practice_ods_code AS practice_code,
        sla_duration,
        row_number() OVER (PARTITION BY practice_code ORDER BY sla_duration) AS place,
        count(*) OVER (PARTITION BY practice_code) AS duration_count
    FROM transfers
    WHERE status IN ('Integrated on time', 'Process failure') AND sla_duration >= 0
)
SELECT
    practice_code,
    duration_count,
    min(sla_duration) FILTER (place * 100 >= 50 * duration_count) AS p50_seconds,
    min(sla_duration) FILTER (place * 100 >= 90 * duration_count) AS p90_seconds,
    min(sla_duration) FILTER (place * 100 >= 99 * duration_count) AS p99_seconds,
    max(sla_duration) AS max_seconds
FROM placed
GROUP BY practice_code, duration_count
