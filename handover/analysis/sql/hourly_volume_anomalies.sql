-- Each hour against the median of the same hour in the four weeks before.
WITH hourly AS (
    SELECT sending_supplier, date_trunc('hour', date_requested) AS hour_start, count(*) AS n
    FROM transfers
    GROUP BY ALL
),
grid AS (
    SELECT *
    FROM (SELECT DISTINCT sending_supplier FROM transfers WHERE sending_supplier IS NOT NULL),
        range(TIMESTAMP '2023-12-04', TIMESTAMP '2024-04-08', INTERVAL 1 HOUR) AS series(hour_start)
),
compared AS (
    SELECT
        sending_supplier,
        hour_start,
        coalesce(n, 0) AS transfer_count,
        median(coalesce(n, 0)) OVER (
            PARTITION BY sending_supplier, isodow(hour_start), hour(hour_start) ORDER BY hour_start
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM grid LEFT JOIN hourly USING (sending_supplier, hour_start)
)
SELECT *, (transfer_count - baseline) / sqrt(baseline + 1) AS anomaly_score
FROM compared
WHERE hour_start >= TIMESTAMP '2024-01-01'
