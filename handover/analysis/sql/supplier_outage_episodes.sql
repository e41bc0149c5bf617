-- Runs of bad hours per sending supplier.
WITH hourly AS (
    SELECT *, date_trunc('hour', date_requested) AS hour_start FROM transfers
),
bad AS (
    SELECT
        sending_supplier,
        hour_start,
        hour_start - to_hours(row_number() OVER (PARTITION BY sending_supplier ORDER BY hour_start))
            AS island
    FROM hourly
    GROUP BY sending_supplier, hour_start
    HAVING count(*) FILTER (status = 'Technical failure') >= greatest(2, 0.4 * count(*))
)
SELECT
    sending_supplier,
    min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    CAST(count(DISTINCT hour_start) AS INTEGER) AS bad_hours,
    count(*) AS transfer_count,
    count(*) FILTER (status = 'Technical failure') AS technical_failures,
    count(DISTINCT requesting_practice_ods_code) FILTER (status = 'Technical failure')
        AS practices_hit
FROM hourly JOIN bad USING (sending_supplier, hour_start)
GROUP BY sending_supplier, island
