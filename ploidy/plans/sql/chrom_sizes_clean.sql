WITH sizes AS (SELECT chrom, arg_max(length, line_no) AS length FROM chrom_sizes GROUP BY chrom)
SELECT s.chrom, s.length,
  EXISTS (SELECT 1 FROM genome_bins b WHERE b.chrom = s.chrom AND b.bin_set = '5k') AS has_bins_5k,
  EXISTS (SELECT 1 FROM genome_bins b WHERE b.chrom = s.chrom AND b.bin_set = '50k') AS has_bins_50k
FROM sizes s
