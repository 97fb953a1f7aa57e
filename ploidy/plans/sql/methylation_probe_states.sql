WITH calls AS (SELECT DISTINCT * FROM mod_calls),
col AS (
  SELECT sample_id, read_id, ref_build, chrom, ref_pos, strand, least(sum(call_prob), 1.0) AS prob,
    CAST(count(DISTINCT mod_code) AS INTEGER) AS n_codes, bool_or(is_primary) AS is_primary
  FROM calls GROUP BY sample_id, read_id, ref_build, chrom, ref_pos, strand),
p AS (SELECT DISTINCT probe_id, ref_build, chrom, start, "end" FROM probes)
SELECT c.sample_id, c.ref_build, p.probe_id, count(*) AS n_calls, avg(c.prob) AS mean_prob, avg(c.prob) >= 0.5 AS methylated
FROM col c JOIN p ON p.ref_build = c.ref_build AND p.chrom = c.chrom AND c.ref_pos BETWEEN p.start - 25 AND p."end" + 25
GROUP BY ALL
