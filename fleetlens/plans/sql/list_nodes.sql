-- Newest connection per peer id (ties by greater id); one row for all null-peer connections.
SELECT id, ip_addr, peer_id, created_at, audit, name, chain, version, authority, startup_time, implementation
FROM (
  SELECT *, row_number() OVER (PARTITION BY peer_id ORDER BY created_at DESC, id DESC) AS rn
  FROM peer_connections
) WHERE rn = 1
ORDER BY peer_id ASC NULLS LAST
