-- The received records that were integrated late or not at all.
SELECT
    source_row,
    requesting_practice_sicbl_ods_code AS location_code,
    requesting_practice_ods_code AS practice_code,
    requesting_practice_name AS practice_name,
    requesting_practice_asid,
    sending_supplier,
    conversation_id,
    date_requested,
    failure_reason,
    sla_duration
FROM transfers
WHERE status IN ('Integrated on time', 'Process failure')
    AND failure_reason IN ('Integrated late', 'Transferred, not integrated')
