WITH dr AS (SELECT DISTINCT read_id, sample_id, channel, start_time, duration_s, read_length FROM seq_reads),
n AS (SELECT *, lead(read_id) OVER w AS complement_id, lead(start_time) OVER w AS n_start, lead(read_length) OVER w AS n_len
      FROM dr WINDOW w AS (PARTITION BY sample_id, channel ORDER BY start_time, read_id))
SELECT sample_id, channel, read_id AS template_id, complement_id FROM n
WHERE complement_id IS NOT NULL
  AND (epoch_us(n_start) - epoch_us(start_time)) / 1e6 - duration_s BETWEEN 0 AND 5.0
  AND read_length IS NOT NULL AND n_len IS NOT NULL AND abs(read_length - n_len) <= 0.1 * greatest(read_length, n_len)
