SELECT sample_id,
  count(*) FILTER (WHERE (flag & 4) = 0 AND (flag & 256) = 0 AND (flag & 2048) = 0) AS n_primary,
  count(*) FILTER (WHERE (flag & 256) <> 0) AS n_secondary,
  count(*) FILTER (WHERE (flag & 2048) <> 0) AS n_supplementary,
  count(*) FILTER (WHERE (flag & 4) <> 0) AS n_unmapped,
  count(*) FILTER (WHERE mapq >= 1 AND aln_score >= 120) AS n_used,
  count(DISTINCT qname) AS n_reads,
  count(*) FILTER (WHERE aln_score IS NULL) AS n_no_score
FROM alignments GROUP BY sample_id
