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
sliced AS (SELECT * FROM sl WHERE el >= 0 AND slice <= n_slices),
tot AS (SELECT sample_id, slice, count(*) AS n_reads, CAST(sum(read_length) AS BIGINT) AS total_bases, median(mean_qscore) AS median_q FROM sliced GROUP BY ALL),
lens AS (SELECT s.sample_id, s.slice, s.read_length,
           sum(s.read_length) OVER (PARTITION BY s.sample_id, s.slice ORDER BY s.read_length DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
         FROM sliced s WHERE s.read_length IS NOT NULL),
n50 AS (SELECT l.sample_id, l.slice, max(l.read_length) AS n50 FROM lens l JOIN tot t ON t.sample_id = l.sample_id AND t.slice = l.slice
        WHERE l.cum * 2 >= t.total_bases GROUP BY ALL)
SELECT t.sample_id, t.slice, t.n_reads, t.total_bases, CAST(n50.n50 AS BIGINT) AS n50, t.median_q
FROM tot t LEFT JOIN n50 ON n50.sample_id = t.sample_id AND n50.slice = t.slice
