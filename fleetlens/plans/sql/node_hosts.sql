-- Distinct hosts of connections with logs.
SELECT DISTINCT split_part(ip_addr, ':', 1) AS host
FROM peer_connections c
WHERE EXISTS (SELECT 1 FROM node_logs l WHERE l.peer_connection_id = c.id)
