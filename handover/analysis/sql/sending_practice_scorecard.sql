-- Each sending practice's figures and commonest sender error.
WITH figures AS (
    SELECT
        sending_practice_ods_code AS practice_code,
        count(*) AS sent,
        count(*) FILTER (status = 'Technical failure') AS technical_failures,
        technical_failures / sent * 100 AS failure_pct,
        count(*) FILTER (last_sender_message_timestamp IS NULL) AS unanswered,
        avg(epoch_us(last_sender_message_timestamp) - epoch_us(date_requested))
            FILTER (last_sender_message_timestamp >= date_requested) / 1e6 AS mean_reply_seconds
    FROM transfers
    GROUP BY practice_code
),
commonest AS (
    SELECT sending_practice_ods_code AS practice_code, code
    FROM transfers, unnest(list_distinct(sender_error_codes)) AS entry(code)
    GROUP BY practice_code, code
    QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY count(*) DESC, code) = 1
)
SELECT
    figures.*,
    code AS top_code,
    CASE WHEN code IS NOT NULL THEN coalesce(description, 'Unknown error code') END
        AS top_description
FROM figures
LEFT JOIN commonest ON commonest.practice_code IS NOT DISTINCT FROM figures.practice_code
LEFT JOIN error_codes USING (code)
