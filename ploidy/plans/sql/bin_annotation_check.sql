SELECT g.bin_id, g.bin_set, gc.gc_content, gc.chrom_arm,
  EXISTS (SELECT 1 FROM bad_bins x WHERE x.bin_set = g.bin_set AND x.bin_no = g.bin_no) AS is_bad,
  c.reads AS control_reads, c.proportion AS control_proportion,
  CASE WHEN c.bin_id IS NULL THEN NULL ELSE (c.chromosome = g.chrom AND c.start = g.start AND c.stop = g."end") END AS control_match,
  starts_with(gc.chrom_arm, regexp_replace(g.chrom, '^chr', '')) AS arm_match
FROM genome_bins g LEFT JOIN bin_gc gc ON gc.bin_id = g.bin_id LEFT JOIN control_profile c ON c.bin_id = g.bin_id
