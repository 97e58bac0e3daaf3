-- Markers ordered by run, byte-wise name and id.
SELECT id, benchmark_id, name, phase, created_at FROM bench_markers
ORDER BY benchmark_id, name COLLATE "C", id
