SELECT a.qname, a.sample_id, a.flag, a.rname, a.pos - 1 AS pos0, b.bin_id
FROM alignments a
LEFT JOIN genome_bins b ON b.bin_set = '5k' AND b.chrom = a.rname AND b.start <= a.pos - 1 AND a.pos - 1 < b."end"
WHERE (a.flag & 4) = 0
