SELECT qname, sample_id, time_slice, flag, rname, pos, mapq, cigar, aln_score FROM alignments
WHERE mapq >= 1 AND aln_score >= 120
