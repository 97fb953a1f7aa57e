WITH a AS (SELECT DISTINCT chrom_arm FROM bin_gc),
t AS (SELECT chrom_arm, regexp_replace(regexp_replace(left(chrom_arm, length(chrom_arm) - 1), '^chr', ''), '_.*$', '') AS txt,
             right(chrom_arm, 1) AS arm FROM a),
n AS (SELECT chrom_arm, arm, CASE WHEN txt = 'X' THEN 23 WHEN txt = 'Y' THEN 24
                                  WHEN regexp_full_match(txt, '[0-9]+') THEN CAST(txt AS INTEGER) END AS chrom_no FROM t)
SELECT chrom_arm, chrom_no, arm, CAST(row_number() OVER (ORDER BY chrom_no NULLS LAST, arm, chrom_arm) AS INTEGER) AS arm_order FROM n
