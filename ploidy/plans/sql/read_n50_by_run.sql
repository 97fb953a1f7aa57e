-- Per whole run: distinct reads, bases, N50 and median mean quality of every listed read.
WITH dr AS (SELECT DISTINCT read_id, sample_id, read_length, mean_qscore FROM seq_reads),
tot AS (SELECT sample_id, count(*) AS n_reads, CAST(sum(read_length) AS BIGINT) AS total_bases,
          median(mean_qscore) AS median_q FROM dr GROUP BY sample_id),
lens AS (SELECT sample_id, read_length,
           sum(read_length) OVER (PARTITION BY sample_id ORDER BY read_length DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
         FROM dr WHERE read_length IS NOT NULL),
n50 AS (SELECT l.sample_id, max(l.read_length) AS n50 FROM lens l JOIN tot t ON t.sample_id = l.sample_id
        WHERE l.cum * 2 >= t.total_bases GROUP BY l.sample_id)
SELECT t.sample_id, t.n_reads, t.total_bases, CAST(n50.n50 AS BIGINT) AS n50, t.median_q
FROM tot t LEFT JOIN n50 ON n50.sample_id = t.sample_id
