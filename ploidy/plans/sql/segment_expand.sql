WITH excl AS (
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
lap AS (SELECT sample_id, bin_id, bin_no, chrom, start, (bincount + 1) / avg(bincount + 1) OVER (PARTITION BY sample_id) AS ratio FROM counts),
good AS (
  SELECT bin_id, CAST(row_number() OVER (ORDER BY bin_no) AS INTEGER) AS good_row FROM genome_bins g
  WHERE bin_set = '5k' AND NOT EXISTS (SELECT 1 FROM bad_bins x WHERE x.bin_set = '5k' AND x.bin_no = g.bin_no)),
arms AS (
  SELECT chrom_arm, row_number() OVER (ORDER BY chrom_no NULLS LAST, arm, chrom_arm) AS arm_order FROM (
    SELECT chrom_arm, right(chrom_arm, 1) AS arm,
      CASE WHEN txt = 'X' THEN 23 WHEN txt = 'Y' THEN 24 WHEN regexp_full_match(txt, '[0-9]+') THEN CAST(txt AS INTEGER) END AS chrom_no
    FROM (SELECT DISTINCT chrom_arm, regexp_replace(regexp_replace(left(chrom_arm, length(chrom_arm) - 1), '^chr', ''), '_.*$', '') AS txt FROM bin_gc))),
gp AS (
  SELECT l.sample_id, l.bin_id, l.bin_no, l.start, gc.chrom_arm, log2(l.ratio) AS x,
    (row_number() OVER (PARTITION BY l.sample_id, gc.chrom_arm ORDER BY l.bin_no) - 1) // 10 AS blk
  FROM lap l JOIN good USING (bin_id) JOIN bin_gc gc ON gc.bin_id = l.bin_id),
segs0 AS (
  SELECT sample_id, chrom_arm, arg_min(start, bin_no) AS loc_start, arg_max(start, bin_no) AS loc_end,
         count(*) AS num_mark, avg(x) AS seg_mean
  FROM gp GROUP BY sample_id, chrom_arm, blk),
segs AS (
  SELECT s.sample_id, s.chrom_arm, s.loc_start, s.loc_end, s.num_mark, s.seg_mean,
    CAST(sum(num_mark) OVER w - num_mark + 1 AS BIGINT) AS seg_start, CAST(sum(num_mark) OVER w AS BIGINT) AS seg_end,
    row_number() OVER w AS segnum
  FROM segs0 s LEFT JOIN arms a ON a.chrom_arm = s.chrom_arm
  WINDOW w AS (PARTITION BY s.sample_id ORDER BY a.arm_order NULLS LAST, s.chrom_arm, s.loc_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT s.sample_id, g.bin_id, g.good_row, s.segnum, pow(2, s.seg_mean) AS seg_value
FROM segs s JOIN good g ON g.good_row BETWEEN s.seg_start AND s.seg_end
