-- Each pathway's part in the monthly change of the failure percentage.
WITH monthly AS (
    SELECT
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        [requesting_supplier, sending_supplier] AS pathway,
        count(*) AS row_count,
        count(*) FILTER (status = 'Technical failure') / count(*) AS rate
    FROM transfers
    GROUP BY ALL
),
this AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_start) AS weight FROM monthly
),
earlier AS (
    SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM this
)
SELECT
    month_start,
    pathway[1] AS requesting_supplier,
    pathway[2] AS sending_supplier,
    coalesce(earlier.row_count, 0) AS rows_before,
    coalesce(this.row_count, 0) AS rows_now,
    100 * (coalesce(this.weight, 0) - coalesce(earlier.weight, 0)) * coalesce(earlier.rate, 0)
        AS mix_points,
    100 * coalesce(this.weight, 0) * (coalesce(this.rate, 0) - coalesce(earlier.rate, 0))
        AS rate_points
FROM this FULL JOIN earlier USING (month_start, pathway)
WHERE month_start IN (SELECT month_start FROM this INTERSECT SELECT month_start FROM earlier)
