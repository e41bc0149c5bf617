-- Each practice's monthly, previous and running share of missed targets.
WITH monthly AS (
    SELECT
        requesting_practice_ods_code AS practice_code,
        CAST(date_trunc('month', file_date) AS DATE) AS month_start,
        count(*) AS received,
        count(*) FILTER (failure_reason IN ('Integrated late', 'Transferred, not integrated'))
            AS breaches,
        breaches / received * 100 AS breach_pct
    FROM transfers
    WHERE status IN ('Integrated on time', 'Process failure') AND practice_code IS NOT NULL
    GROUP BY practice_code, month_start
)
SELECT
    this.*,
    previous.breach_pct AS previous_month_pct,
    sum(this.breaches) OVER so_far / sum(this.received) OVER so_far * 100 AS running_breach_pct
FROM monthly AS this
LEFT JOIN monthly AS previous ON previous.practice_code = this.practice_code
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
WINDOW so_far AS (PARTITION BY this.practice_code ORDER BY this.month_start)
