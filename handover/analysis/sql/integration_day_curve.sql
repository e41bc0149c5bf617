-- The share of each cohort that is integrated after 1 to 14 days.
WITH curve AS (
    SELECT
        CAST(date_trunc('week', file_date) AS DATE) AS week_start,
        requesting_supplier,
        CAST(n AS INTEGER) AS day_no,
        count(*) AS received,
        count(*) FILTER (sla_duration <= n * 86400) AS integrated_by_day
    FROM transfers, generate_series(1, 14) AS series(n)
    WHERE status IN ('Integrated on time', 'Process failure')
    GROUP BY ALL
)
SELECT
    week_start, requesting_supplier, day_no, received,
    integrated_by_day - lag(integrated_by_day, 1, 0) OVER (
        PARTITION BY week_start, requesting_supplier ORDER BY day_no
    ) AS integrated_on_day,
    integrated_by_day,
    integrated_by_day / received * 100 AS integrated_pct
FROM curve
