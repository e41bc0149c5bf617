-- Volume, failures and net flow on each route.
WITH routes AS (
    SELECT
        sending_practice_sicbl_ods_code AS from_location,
        requesting_practice_sicbl_ods_code AS to_location,
        count(*) AS transfer_count,
        count(*) FILTER (status = 'Technical failure') AS technical_failures
    FROM transfers
    WHERE from_location IS NOT NULL AND to_location IS NOT NULL
    GROUP BY ALL
)
SELECT
    route.*,
    route.transfer_count - coalesce(back.transfer_count, 0) AS net_transfers,
    route.transfer_count / sum(route.transfer_count) OVER (PARTITION BY route.to_location) * 100
        AS pct_of_intake
FROM routes AS route
LEFT JOIN routes AS back
    ON back.from_location = route.to_location AND back.to_location = route.from_location
