-- Opening markers with the lowest-id 'end' marker of the same run and name.
SELECT s.id AS start_id, s.benchmark_id, s.name, s.created_at AS start_at, e.id AS end_id, e.created_at AS end_at
FROM bench_markers s
LEFT JOIN (
  SELECT benchmark_id, name, min(id) AS id FROM bench_markers WHERE phase = 'end' GROUP BY 1, 2
) f ON f.benchmark_id = s.benchmark_id AND f.name = s.name
LEFT JOIN bench_markers e ON e.id = f.id
WHERE s.phase <> 'end'
