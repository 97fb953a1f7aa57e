WITH excl AS (
  SELECT sample_id, string_split_regex(trim(pair_line), ' +')[2] AS read_id, time_slice
  FROM duplex_pairs WHERE len(string_split_regex(trim(pair_line), ' +')) >= 2)
SELECT qname, sample_id, flag, rname, pos, mapq, aln_score FROM alignments a
WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.sample_id = a.sample_id AND e.read_id = a.qname)
