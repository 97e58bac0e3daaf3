-- Logs per identified peer and top-level msg; the null msg group counts 0.
SELECT c.peer_id, l.logs->>'$.msg' AS log_type, count(l.logs->>'$.msg') AS qty
FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
WHERE c.peer_id IS NOT NULL
GROUP BY 1, 2
