-- Per sample and build of the calls: probes with a state, share of the build's probes covered,
-- mean calls per covered probe and share of covered probes called methylated.
WITH s AS (
WITH calls AS (SELECT DISTINCT * FROM mod_calls),
col AS (
  SELECT sample_id, read_id, ref_build, chrom, ref_pos, strand, least(sum(call_prob), 1.0) AS prob,
    CAST(count(DISTINCT mod_code) AS INTEGER) AS n_codes, bool_or(is_primary) AS is_primary
  FROM calls GROUP BY sample_id, read_id, ref_build, chrom, ref_pos, strand),
p AS (SELECT DISTINCT probe_id, ref_build, chrom, start, "end" FROM probes)
SELECT c.sample_id, c.ref_build, p.probe_id, count(*) AS n_calls, avg(c.prob) AS mean_prob, avg(c.prob) >= 0.5 AS methylated
FROM col c JOIN p ON p.ref_build = c.ref_build AND p.chrom = c.chrom AND c.ref_pos BETWEEN p.start - 25 AND p."end" + 25
GROUP BY ALL
),
p AS (SELECT ref_build, count(DISTINCT probe_id) AS n_probes FROM probes GROUP BY ref_build),
k AS (SELECT DISTINCT sample_id, ref_build FROM mod_calls),
a AS (SELECT sample_id, ref_build, count(*) AS n_covered, avg(n_calls) AS calls_per_probe,
        avg(CASE WHEN methylated THEN 1.0 ELSE 0.0 END) AS share_methylated
      FROM s GROUP BY sample_id, ref_build)
SELECT k.sample_id, k.ref_build, CAST(COALESCE(a.n_covered, 0) AS BIGINT) AS n_probes_covered,
  CAST(p.n_probes AS BIGINT) AS n_probes, COALESCE(a.n_covered, 0) * 1.0 / p.n_probes AS coverage,
  a.calls_per_probe, a.share_methylated
FROM k LEFT JOIN a ON a.sample_id = k.sample_id AND a.ref_build = k.ref_build
LEFT JOIN p ON p.ref_build = k.ref_build
