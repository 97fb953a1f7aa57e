WITH sizes AS (SELECT chrom, arg_max(length, line_no) AS length FROM chrom_sizes GROUP BY chrom),
offs AS (SELECT chrom, length, CAST(COALESCE(SUM(length) OVER (ORDER BY chrom ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset" FROM sizes),
b AS (SELECT g.bin_id, g.bin_no, o."offset" + g.start AS abs_start FROM genome_bins g JOIN offs o ON o.chrom = g.chrom WHERE g.bin_set = '5k'),
bl AS (SELECT abs_start, arg_max(bin_id, bin_no) AS bin_id FROM b GROUP BY abs_start),
lastb AS (SELECT arg_max(bin_id, abs_start) AS bin_id FROM bl),
r AS (
  SELECT a.qname, a.sample_id, a.flag, a.rname, a.pos, o."offset" + a.pos - 1 AS abs_pos
  FROM alignments a JOIN offs o ON o.chrom = a.rname
  WHERE (a.flag & 4) = 0 AND a.rname IN (SELECT chrom FROM genome_bins WHERE bin_set = '5k'))
SELECT r.qname, r.sample_id, r.flag, r.rname, r.pos, COALESCE(bl.bin_id, (SELECT bin_id FROM lastb)) AS bin_id
FROM r ASOF LEFT JOIN bl ON r.abs_pos >= bl.abs_start
