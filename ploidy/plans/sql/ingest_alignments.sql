SELECT *, CASE WHEN (flag & 4) = 0 THEN pos - 1 END AS pos0, ((flag & 256) = 0 AND (flag & 2048) = 0) AS is_primary
FROM alignments
WHERE flag BETWEEN 0 AND 4095 AND mapq BETWEEN 0 AND 255
  AND (((flag & 4) <> 0 AND rname = '*' AND pos = 0) OR ((flag & 4) = 0 AND rname <> '*' AND pos >= 1 AND cigar <> '*'))
