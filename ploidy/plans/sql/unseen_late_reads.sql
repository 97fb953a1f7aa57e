WITH runs AS (
  SELECT sample_id, make_timestamp(epoch_us(run_start) + n_slices * CAST(floor(runtime_hours * 3600.0 / n_slices) AS BIGINT) * 1000000) AS last_t
  FROM sample_runs WHERE n_slices >= 1),
firsts AS (SELECT sample_id, read_id, min(listed_at) AS fl, min(start_time) AS st,
                  max((epoch_us(listed_at) - epoch_us(start_time)) / 1e6) AS delay FROM seq_reads GROUP BY ALL),
late AS (SELECT f.*, r.last_t FROM firsts f JOIN runs r ON r.sample_id = f.sample_id WHERE epoch_us(f.fl) >= epoch_us(r.last_t))
SELECT r.sample_id, count(l.read_id) AS n_unseen,
  count(l.read_id) FILTER (WHERE epoch_us(l.st) >= epoch_us(l.last_t)) AS n_started_after_end, max(l.delay) AS max_delay_s
FROM runs r LEFT JOIN late l ON l.sample_id = r.sample_id GROUP BY r.sample_id
