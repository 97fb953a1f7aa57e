WITH runs AS (
  SELECT sample_id, run_start, n_slices, CAST(floor(runtime_hours * 3600.0 / n_slices) AS BIGINT) AS slice_s
  FROM sample_runs WHERE n_slices >= 1),
snaps AS (SELECT r.*, k.snapshot FROM runs r, LATERAL (SELECT unnest(range(1, r.n_slices + 1)) AS snapshot) k),
firsts AS (SELECT sample_id, read_id, min(listed_at) AS fl, first(read_length) FILTER (WHERE read_length IS NOT NULL) AS read_length FROM seq_reads GROUP BY ALL),
assign AS (
  SELECT f.*, r.n_slices,
    CAST(greatest(floor(((epoch_us(f.fl) - epoch_us(r.run_start)) / 1e6) / r.slice_s) + 1, 1) AS INTEGER) AS snapshot
  FROM firsts f JOIN runs r ON r.sample_id = f.sample_id)
SELECT s.sample_id, CAST(s.snapshot AS INTEGER) AS snapshot, count(a.read_id) AS new_ids, CAST(COALESCE(sum(a.read_length), 0) AS BIGINT) AS listed_bases
FROM snaps s LEFT JOIN assign a ON a.sample_id = s.sample_id AND a.snapshot = s.snapshot
GROUP BY s.sample_id, s.snapshot
