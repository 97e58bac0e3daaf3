SELECT c.peer_id, l.logs->>'$.msg' AS msg, l.logs->>'$.target' AS target, l.logs->>'$.name' AS name,
       CAST(l.logs->>'$.time' AS BIGINT) AS time,
       to_timestamp((floor(epoch_us(l.created_at) / 60000000) + 1) * 60) AS created_at
FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
WHERE c.peer_id IS NOT NULL AND l.logs->>'$.msg' = 'tracing.profiling'
  AND json_type(l.logs, '$.target') = 'VARCHAR' AND json_type(l.logs, '$.name') = 'VARCHAR'
  AND json_type(l.logs, '$.time') = 'VARCHAR' AND regexp_full_match(l.logs->>'$.time', '[+-]?[0-9]+')
  AND TRY_CAST(l.logs->>'$.time' AS BIGINT) IS NOT NULL
