-- Runs of a sending system's technical failures at most two hours apart.
WITH marked AS (
    SELECT
        *,
        date_requested - INTERVAL 2 HOURS > lag(date_requested) OVER (
            PARTITION BY sending_practice_asid ORDER BY date_requested
        ) AS after_pause
    FROM transfers
    WHERE status = 'Technical failure'
        AND sending_practice_asid IS NOT NULL AND date_requested IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (
            PARTITION BY sending_practice_asid ORDER BY date_requested
        ) AS burst
    FROM marked
)
SELECT
    sending_practice_asid,
    min(date_requested) AS first_failure,
    max(date_requested) AS last_failure,
    count(*) AS failures,
    count(DISTINCT requesting_practice_asid) AS requesters
FROM numbered
GROUP BY sending_practice_asid, burst
HAVING count(*) >= 2
