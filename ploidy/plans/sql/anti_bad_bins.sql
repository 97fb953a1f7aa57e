SELECT bin_id, bin_no, chrom, start, CAST(row_number() OVER (ORDER BY bin_no) AS INTEGER) AS good_row
FROM genome_bins g WHERE bin_set = '5k'
  AND NOT EXISTS (SELECT 1 FROM bad_bins x WHERE x.bin_set = '5k' AND x.bin_no = g.bin_no)
