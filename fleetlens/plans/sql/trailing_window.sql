-- Records of identified nodes strictly newer than 2026-11-04 00:00 UTC minus 10,800 s.
SELECT l.id, c.peer_id, l.logs->>'$.msg' AS msg, l.created_at
FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
WHERE c.peer_id IS NOT NULL AND l.created_at > TIMESTAMPTZ '2026-11-03 21:00:00+00'
