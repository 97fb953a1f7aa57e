WITH sizes AS (SELECT chrom, arg_max(length, line_no) AS length FROM chrom_sizes GROUP BY chrom),
offs AS (SELECT chrom, length, CAST(COALESCE(SUM(length) OVER (ORDER BY chrom ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset" FROM sizes)
SELECT chrom, length, "offset", CAST(SUM(length) OVER () AS BIGINT) AS genome_size FROM offs
