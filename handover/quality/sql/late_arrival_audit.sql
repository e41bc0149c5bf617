-- Each date's filed rows against its requested rows.
WITH dated AS (
    SELECT file_date, CAST(date_requested AS DATE) AS request_date FROM transfers
),
filed AS (
    SELECT
        file_date AS audit_date,
        count(*) AS filed_rows,
        count(*) FILTER (request_date IS NULL) AS undated_rows,
        count(*) FILTER (request_date < file_date) AS from_earlier_days,
        count(*) FILTER (request_date > file_date) AS from_later_days
    FROM dated
    GROUP BY file_date
),
requested AS (
    SELECT
        request_date AS audit_date,
        count(*) AS requested_rows,
        count(*) FILTER (file_date > request_date) AS filed_late,
        CAST(max(file_date - request_date) AS INTEGER) AS max_lag_days
    FROM dated
    WHERE request_date IS NOT NULL
    GROUP BY request_date
)
SELECT
    audit_date,
    coalesce(filed_rows, 0) AS filed_rows,
    coalesce(undated_rows, 0) AS undated_rows,
    coalesce(from_earlier_days, 0) AS from_earlier_days,
    coalesce(from_later_days, 0) AS from_later_days,
    coalesce(requested_rows, 0) AS requested_rows,
    coalesce(filed_late, 0) AS filed_late,
    max_lag_days
FROM filed FULL JOIN requested USING (audit_date)
