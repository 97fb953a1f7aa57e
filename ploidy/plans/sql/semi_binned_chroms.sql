SELECT qname, sample_id, flag, rname, pos FROM alignments
WHERE rname IN (SELECT chrom FROM genome_bins WHERE bin_set = '5k')
