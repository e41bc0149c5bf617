-- Connected groups of practices with repeated technical failures between them.
WITH RECURSIVE links AS (
    SELECT a, b
    FROM (
        SELECT
            unnest([requesting_practice_ods_code, sending_practice_ods_code]) AS a,
            unnest([sending_practice_ods_code, requesting_practice_ods_code]) AS b,
            conversation_id
        FROM transfers
        WHERE status = 'Technical failure'
    )
    WHERE a <> b
    GROUP BY a, b
    HAVING count(DISTINCT conversation_id) >= 2
),
reach AS (
    SELECT a AS practice_code, a AS reached FROM links
    UNION
    SELECT practice_code, b FROM reach JOIN links ON a = reached
)
SELECT
    practice_code,
    (SELECT count(*) FROM links WHERE a = practice_code) AS linked_practices,
    min(reached) AS group_code,
    count(*) AS group_size
FROM reach
GROUP BY practice_code
