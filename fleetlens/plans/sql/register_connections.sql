-- One connection row per session.
SELECT connection_id AS id, coalesce(ip_addr, 'Unable to decode remote IP') AS ip_addr, CAST(NULL AS VARCHAR) AS peer_id,
       opened_at AS created_at, path = '/audit' AS audit, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS chain,
       CAST(NULL AS VARCHAR) AS version, CAST(NULL AS BOOLEAN) AS authority, CAST(NULL AS BIGINT) AS startup_time,
       CAST(NULL AS VARCHAR) AS implementation
FROM node_sessions
