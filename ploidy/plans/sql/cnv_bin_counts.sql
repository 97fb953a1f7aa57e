WITH excl AS (
  SELECT sample_id, string_split_regex(trim(pair_line), ' +')[2] AS read_id, time_slice
  FROM duplex_pairs WHERE len(string_split_regex(trim(pair_line), ' +')) >= 2),
used AS (
  SELECT a.sample_id, a.qname, a.rname, a.pos - 1 AS pos0 FROM alignments a
  WHERE a.mapq >= 1 AND a.aln_score >= 120
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.sample_id = a.sample_id AND e.read_id = a.qname)),
bins AS (SELECT bin_id, bin_no, chrom, start, "end" FROM genome_bins WHERE bin_set = '5k'),
assigned AS (
  SELECT u.sample_id, b.bin_id FROM used u
  LEFT JOIN bins b ON b.chrom = u.rname AND b.start <= u.pos0 AND u.pos0 < b."end"),
cnt AS (SELECT sample_id, bin_id, count(*) AS n FROM assigned WHERE bin_id IS NOT NULL GROUP BY ALL),
samples AS (SELECT DISTINCT sample_id FROM alignments),
grid AS (
  SELECT s.sample_id, b.bin_id, b.bin_no, b.chrom, b.start, b."end", CAST(COALESCE(c.n, 0) AS BIGINT) AS bincount
  FROM samples s CROSS JOIN bins b LEFT JOIN cnt c ON c.sample_id = s.sample_id AND c.bin_id = b.bin_id),
counts AS (
  SELECT *, CASE WHEN sum(bincount) OVER (PARTITION BY sample_id) > 0
                 THEN bincount / avg(bincount) OVER (PARTITION BY sample_id) END AS ratio
  FROM grid)
SELECT sample_id, bin_id, chrom, start, "end", bincount, ratio FROM counts
