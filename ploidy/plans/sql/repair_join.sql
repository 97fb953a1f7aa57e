WITH recs AS (SELECT DISTINCT * FROM alignments WHERE mapq >= 1 AND aln_score >= 120),
calls AS (SELECT DISTINCT * FROM mod_calls)
SELECT c.sample_id, c.read_id, r.flag, r.rname, r.pos, c.ref_build, c.ref_pos, c.strand, c.mod_code, c.call_prob
FROM calls c JOIN recs r ON r.sample_id = c.sample_id AND r.qname = c.read_id
