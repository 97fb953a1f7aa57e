WITH excl AS (
  SELECT sample_id, string_split_regex(trim(pair_line), ' +')[2] AS read_id, time_slice
  FROM duplex_pairs WHERE len(string_split_regex(trim(pair_line), ' +')) >= 2),
used AS (
  SELECT a.sample_id, a.qname, a.rname, a.pos - 1 AS pos0 FROM alignments a
  WHERE a.mapq >= 1 AND a.aln_score >= 120
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.sample_id = a.sample_id AND e.read_id = a.qname)),
bins AS (SELECT bin_id, bin_no, chrom, start, "end" FROM genome_bins WHERE bin_set = '50k'),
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
  FROM grid), ctl AS (
  SELECT *, (CASE WHEN proportion IS NULL THEN NULL WHEN proportion = 0 THEN 0.0 ELSE round_even(proportion / pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10), 0) * pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10) END) AS ph FROM control_profile
  WHERE chromosome IN ('chr1', 'chr2', 'chr3', 'chr4', 'chr5', 'chr6', 'chr7', 'chr8', 'chr9', 'chr10', 'chr11', 'chr12', 'chr13', 'chr14', 'chr15', 'chr16', 'chr17', 'chr18', 'chr19', 'chr20', 'chr21', 'chr22') AND proportion IS NOT NULL),
c5 AS (SELECT (CASE WHEN p IS NULL THEN NULL WHEN p = 0 THEN 0.0 ELSE round_even(p / pow(2, greatest(((floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + 1) <= abs(p) THEN 1 ELSE 0 END), -14) - 10), 0) * pow(2, greatest(((floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + 1) <= abs(p) THEN 1 ELSE 0 END), -14) - 10) END) AS c5 FROM (SELECT quantile_cont(ph, 0.002) AS p FROM ctl)),
kept AS (SELECT ctl.*, c5.c5 FROM ctl, c5 WHERE ctl.ph > c5.c5), ratio AS (
  SELECT c.sample_id, k.bin_id, k.chromosome, k.start, k.stop, k.gene, k.ph, c.ratio / k.ph AS ratio
  FROM counts c JOIN kept k ON k.bin_id = c.bin_id), z AS (
  SELECT *, CASE WHEN stddev_pop(ratio) OVER w <> 0 THEN (ratio - avg(ratio) OVER w) / stddev_pop(ratio) OVER w END AS zval,
         row_number() OVER (PARTITION BY sample_id, chromosome ORDER BY start) AS idx
  FROM ratio WINDOW w AS (PARTITION BY sample_id, chromosome)),
hits AS (
  SELECT *, idx - row_number() OVER (PARTITION BY sample_id, chromosome ORDER BY idx) AS island FROM z WHERE ratio > 5.0),
runs0 AS (
  SELECT *, min(idx) OVER (PARTITION BY sample_id, chromosome, island) AS run_start_idx,
         count(*) OVER (PARTITION BY sample_id, chromosome, island) AS run_len FROM hits),
runs AS (SELECT * FROM runs0 WHERE run_len >= 2),
veto AS (
  SELECT r.sample_id, r.chromosome, count(*) AS n_hits,
         bool_or(EXISTS (SELECT 1 FROM runs o WHERE o.sample_id = r.sample_id AND o.chromosome = r.chromosome
                                               AND o.bin_id <> r.bin_id AND o.stop = r.start)) AS kept
  FROM runs r GROUP BY ALL)
SELECT sample_id, chromosome, n_hits, kept FROM veto
