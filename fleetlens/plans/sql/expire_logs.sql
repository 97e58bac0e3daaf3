-- Logs surviving a 3-hour retention at 2026-11-04 00:00 UTC; audit logs always survive.
SELECT l.id, l.peer_connection_id, l.created_at
FROM node_logs l LEFT JOIN peer_connections c ON c.id = l.peer_connection_id
WHERE NOT (coalesce(c.audit = false, false) AND l.created_at < TIMESTAMPTZ '2026-11-03 21:00:00+00')
