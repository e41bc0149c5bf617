-- Each sender's failures against those that its pathways predict.
WITH rated AS (
    SELECT
        sending_practice_ods_code AS practice_code,
        if(status = 'Technical failure', 1, 0) AS failed,
        avg(failed) OVER (PARTITION BY requesting_supplier, sending_supplier) AS rate
    FROM transfers
),
scored AS (
    SELECT
        practice_code,
        count(*) AS sent,
        CAST(sum(failed) AS BIGINT) AS technical_failures,
        fsum(rate) AS expected_failures,
        (sum(failed) - fsum(rate)) / sqrt(nullif(fsum(rate * (1 - rate)), 0)) AS z_score
    FROM rated
    WHERE practice_code IS NOT NULL
    GROUP BY practice_code
)
SELECT * REPLACE (if(abs(z_score) <= 1e-9, 0, z_score) AS z_score) FROM scored
