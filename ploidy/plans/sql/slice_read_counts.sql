WITH runs AS (
  SELECT sample_id, run_start, n_slices, CAST(floor(runtime_hours * 3600.0 / n_slices) AS BIGINT) AS slice_s
  FROM sample_runs WHERE n_slices >= 1),
dr AS (SELECT DISTINCT read_id, sample_id, start_time, read_length, mean_qscore FROM seq_reads),
sl AS (
  SELECT dr.*, runs.run_start, runs.slice_s,
    (epoch_us(dr.start_time) - epoch_us(runs.run_start)) / 1e6 AS el,
    CAST(floor(((epoch_us(dr.start_time) - epoch_us(runs.run_start)) / 1e6) / runs.slice_s) + 1 AS INTEGER) AS slice,
    runs.n_slices
  FROM dr JOIN runs ON runs.sample_id = dr.sample_id WHERE runs.slice_s > 0),
sliced AS (SELECT * FROM sl WHERE el >= 0 AND slice <= n_slices)
SELECT sample_id, slice, count(*) AS n_reads,
  count(*) FILTER (WHERE read_length <= 15000 AND mean_qscore >= 10) AS n_pass,
  CAST(COALESCE(sum(read_length) FILTER (WHERE read_length <= 15000 AND mean_qscore >= 10), 0) AS BIGINT) AS pass_bases
FROM sliced GROUP BY ALL
