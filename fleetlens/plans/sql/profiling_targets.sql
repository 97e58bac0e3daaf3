-- Distinct targets of profiling logs, including null.
SELECT DISTINCT logs->>'$.target' AS target FROM node_logs WHERE logs->>'$.msg' = 'tracing.profiling'
