-- Distinct non-null peer ids.
SELECT DISTINCT peer_id FROM peer_connections WHERE peer_id IS NOT NULL
