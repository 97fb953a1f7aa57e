WITH v AS (
  SELECT sample_id, run_start, n_slices, runtime_hours, precalled, trim(timepoints) AS tp,
    regexp_full_match(trim(timepoints), '[0-9]+(\.[0-9]+)?,[0-9]+(\.[0-9]+)?') AS is_num
  FROM sample_runs),
v2 AS (
  SELECT *, CASE WHEN is_num THEN CAST(split_part(tp, ',', 1) AS DOUBLE) END AS a,
            CASE WHEN is_num THEN CAST(split_part(tp, ',', 2) AS DOUBLE) END AS b FROM v),
v3 AS (SELECT *, (tp = 'all' OR (is_num AND a < b)) AS tp_ok, (is_num AND a < b) AS is_pair FROM v2),
r AS (SELECT DISTINCT read_id, sample_id, start_time FROM seq_reads)
SELECT r.read_id, r.sample_id, r.start_time, (epoch_us(r.start_time) - epoch_us(v3.run_start)) / 60000000.0 AS elapsed_min
FROM r JOIN v3 ON v3.sample_id = r.sample_id
WHERE v3.tp = 'all' OR (v3.is_pair AND (epoch_us(r.start_time) - epoch_us(v3.run_start)) / 60000000.0 >= v3.a
                       AND (epoch_us(r.start_time) - epoch_us(v3.run_start)) / 60000000.0 < v3.b)
