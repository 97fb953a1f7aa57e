WITH v AS (
  SELECT sample_id, run_start, n_slices, runtime_hours, precalled, trim(timepoints) AS tp,
    regexp_full_match(trim(timepoints), '[0-9]+(\.[0-9]+)?,[0-9]+(\.[0-9]+)?') AS is_num
  FROM sample_runs),
v2 AS (
  SELECT *, CASE WHEN is_num THEN CAST(split_part(tp, ',', 1) AS DOUBLE) END AS a,
            CASE WHEN is_num THEN CAST(split_part(tp, ',', 2) AS DOUBLE) END AS b FROM v),
v3 AS (SELECT *, (tp = 'all' OR (is_num AND a < b)) AS tp_ok, (is_num AND a < b) AS is_pair FROM v2),
r AS (SELECT sample_id, (CASE WHEN n_slices < 1 THEN 'n_slices' WHEN precalled AND n_slices > 1 THEN 'precalled'
                          WHEN NOT tp_ok THEN 'timepoints' END) IS NULL AS ok FROM v3),
excl AS (
  SELECT sample_id, string_split_regex(trim(pair_line), ' +')[2] AS read_id, time_slice
  FROM duplex_pairs WHERE len(string_split_regex(trim(pair_line), ' +')) >= 2),
used AS (
  SELECT a.sample_id, a.qname, a.rname, a.pos - 1 AS pos0 FROM alignments a
  WHERE a.mapq >= 1 AND a.aln_score >= 120
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.sample_id = a.sample_id AND e.read_id = a.qname)),
bins AS (SELECT bin_id, bin_no, chrom, start, "end" FROM genome_bins WHERE bin_set = '5k'),
assigned AS (
  SELECT u.sample_id, b.bin_id FROM used u
  LEFT JOIN bins b ON b.chrom = u.rname AND b.start <= u.pos0 AND u.pos0 < b."end"),
cnt AS (SELECT sample_id, bin_id, count(*) AS n FROM assigned WHERE bin_id IS NOT NULL GROUP BY ALL),
samples AS (SELECT DISTINCT sample_id FROM alignments),
grid AS (
  SELECT s.sample_id, b.bin_id, b.bin_no, b.chrom, b.start, b."end", CAST(COALESCE(c.n, 0) AS BIGINT) AS bincount
  FROM samples s CROSS JOIN bins b LEFT JOIN cnt c ON c.sample_id = s.sample_id AND c.bin_id = b.bin_id),
counts AS (
  SELECT *, CASE WHEN sum(bincount) OVER (PARTITION BY sample_id) > 0
                 THEN bincount / avg(bincount) OVER (PARTITION BY sample_id) END AS ratio
  FROM grid),
dr AS (SELECT DISTINCT read_id, sample_id, read_length, mean_qscore FROM seq_reads),
rs AS (SELECT sample_id, count(*) AS n_reads, count(*) FILTER (WHERE read_length <= 15000 AND mean_qscore >= 10) AS n_pass FROM dr GROUP BY ALL),
us AS (SELECT sample_id, count(*) AS n_used FROM used GROUP BY ALL),
ds AS (SELECT sample_id, count(DISTINCT read_id) AS duplex_ids FROM excl GROUP BY ALL),
med AS (SELECT sample_id, CAST(trunc(median(bincount)) AS BIGINT) AS median_bincount FROM counts GROUP BY ALL)
SELECT r.sample_id, COALESCE(rs.n_reads, 0) AS n_reads, CASE WHEN rs.n_reads > 0 THEN rs.n_pass / rs.n_reads END AS pass_frac,
  COALESCE(us.n_used, 0) AS n_used, COALESCE(ds.duplex_ids, 0) AS duplex_ids, med.median_bincount, r.ok
FROM r LEFT JOIN rs USING (sample_id) LEFT JOIN us USING (sample_id) LEFT JOIN ds USING (sample_id) LEFT JOIN med USING (sample_id)
