-- Connections with at least one log.
SELECT id, peer_id, audit, created_at FROM peer_connections c
WHERE EXISTS (SELECT 1 FROM node_logs l WHERE l.peer_connection_id = c.id)
