WITH calls AS (SELECT DISTINCT * FROM mod_calls),
col AS (
  SELECT sample_id, read_id, ref_build, chrom, ref_pos, strand, least(sum(call_prob), 1.0) AS prob,
    CAST(count(DISTINCT mod_code) AS INTEGER) AS n_codes, bool_or(is_primary) AS is_primary
  FROM calls GROUP BY sample_id, read_id, ref_build, chrom, ref_pos, strand)
SELECT * FROM col
