-- Newest network-state snapshot per reporter after 2026-11-03 23:00 UTC.
SELECT reporting_peer, id, created_at FROM (
  SELECT c.peer_id AS reporting_peer, l.id, l.created_at,
         row_number() OVER (PARTITION BY c.peer_id ORDER BY l.created_at DESC, l.id DESC) AS rn
  FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
  WHERE l.logs->>'$.msg' = 'system.network_state' AND l.created_at > TIMESTAMPTZ '2026-11-03 23:00:00+00'
) WHERE rn = 1
