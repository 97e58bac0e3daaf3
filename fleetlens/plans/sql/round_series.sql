-- Voting rounds of connections whose address starts with 198.51.100.1, closed range.
SELECT l.id, l.created_at AS time,
       CASE WHEN json_type(l.logs, '$.round') IN ('BIGINT', 'UBIGINT') THEN CAST(l.logs->>'$.round' AS BIGINT)
            WHEN json_type(l.logs, '$.round') = 'VARCHAR' AND regexp_full_match(l.logs->>'$.round', '[0-9]+')
            THEN TRY_CAST(l.logs->>'$.round' AS BIGINT) END AS round
FROM node_logs l JOIN peer_connections c ON c.id = l.peer_connection_id
WHERE l.logs->>'$.msg' = 'afg.announcing_blocks_to_voted_peers' AND starts_with(c.ip_addr, '198.51.100.1')
  AND l.created_at BETWEEN TIMESTAMPTZ '2026-11-02 00:00:00+00' AND TIMESTAMPTZ '2026-11-04 00:00:00+00'
ORDER BY time, l.id
