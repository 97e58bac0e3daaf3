-- Rows, payload bytes and connections per peer, UTC day and msg.
SELECT c.peer_id, CAST(timezone('UTC', l.created_at) AS DATE) AS event_date, l.logs->>'$.msg' AS msg,
       count(*) AS logs, sum(octet_length(encode(l.logs))) AS payload_bytes,
       count(DISTINCT l.peer_connection_id) AS connections
FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
GROUP BY 1, 2, 3
