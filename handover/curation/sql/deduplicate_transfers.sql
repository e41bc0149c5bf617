-- The last row of each conversation. Rows without an id stand alone.
SELECT
    source_row, conversation_id, file_date, status, failure_reason, sla_duration,
    count(*) OVER conversation AS copies,
    count(DISTINCT [status]) OVER conversation > 1 AS status_conflict
FROM transfers
WINDOW conversation AS (PARTITION BY conversation_id, if(conversation_id <> '', NULL, source_row))
QUALIFY row_number() OVER (conversation ORDER BY file_date DESC, source_row DESC) = 1
