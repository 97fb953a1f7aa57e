WITH pos AS (
  SELECT bin_no, chrom, CAST(COALESCE(SUM("end" - start) OVER (ORDER BY bin_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS abspos
  FROM genome_bins WHERE bin_set = '5k'),
kept AS (SELECT * FROM pos p WHERE NOT EXISTS (SELECT 1 FROM bad_bins x WHERE x.bin_set = '5k' AND x.bin_no = p.bin_no)),
b AS (SELECT *, lead(chrom) OVER (ORDER BY bin_no) AS nxt FROM kept)
SELECT chrom, abspos AS border_pos, (COALESCE(lag(abspos) OVER (ORDER BY bin_no), 0) + abspos) / 2.0 AS mid_pos
FROM b WHERE nxt IS NULL OR nxt <> chrom
