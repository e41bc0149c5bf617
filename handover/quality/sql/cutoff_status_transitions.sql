-- Conversations by their status after 0, 3 and 14 days.
WITH day_0 AS (
    SELECT *
    FROM early_transfers
    WHERE conversation_id <> '' AND cutoff_days = 0
    QUALIFY row_number() OVER (
        PARTITION BY conversation_id ORDER BY file_date DESC, source_row DESC
    ) = 1
),
day_3 AS (
    SELECT *
    FROM early_transfers
    WHERE conversation_id <> '' AND cutoff_days = 3
    QUALIFY row_number() OVER (
        PARTITION BY conversation_id ORDER BY file_date DESC, source_row DESC
    ) = 1
),
day_14 AS (
    SELECT *
    FROM transfers
    WHERE conversation_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY conversation_id ORDER BY file_date DESC, source_row DESC
    ) = 1
),
paths AS (
    SELECT
        if(day_0.source_row IS NULL, 'absent', day_0.status) AS status_day_0,
        if(day_3.source_row IS NULL, 'absent', day_3.status) AS status_day_3,
        if(day_14.source_row IS NULL, 'absent', day_14.status) AS status_day_14,
        count(*) AS conversations
    FROM day_0 FULL JOIN day_3 USING (conversation_id) LEFT JOIN day_14 USING (conversation_id)
    GROUP BY ALL
)
SELECT
    *,
    conversations / sum(conversations) OVER (PARTITION BY status_day_0) * 100 AS pct_of_day_0_status
FROM paths
