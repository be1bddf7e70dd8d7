WITH requests AS (
    SELECT DISTINCT span_id, TRY_CAST(input AS JSON) AS body FROM trace_spans WHERE tool = 'create_service_order'
), members AS (
    SELECT span_id, list_transform(
        json_extract(body, ['$.machine_id', '$.fault_code', '$.part_id', '$.technician_notes']),
        lambda item: CASE WHEN json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$') END
    ) AS member
    FROM requests WHERE json_type(body) = 'OBJECT'
)
SELECT span_id AS request_id, 'SO-' || left(sha256('request_id=' || span_id), 32) AS order_id,
       member[1] AS machine_id, TIMESTAMPTZ '2026-07-25 00:00:00+00' AS created_ts, member[2] AS fault_code,
       member[3] AS part_id, member[4] AS technician_notes, 'pending' AS status
FROM members
