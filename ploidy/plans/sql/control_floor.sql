WITH ctl AS (
  SELECT *, (CASE WHEN proportion IS NULL THEN NULL WHEN proportion = 0 THEN 0.0 ELSE round_even(proportion / pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10), 0) * pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10) END) AS ph FROM control_profile
  WHERE chromosome IN ('chr1', 'chr2', 'chr3', 'chr4', 'chr5', 'chr6', 'chr7', 'chr8', 'chr9', 'chr10', 'chr11', 'chr12', 'chr13', 'chr14', 'chr15', 'chr16', 'chr17', 'chr18', 'chr19', 'chr20', 'chr21', 'chr22') AND proportion IS NOT NULL),
c5 AS (SELECT (CASE WHEN p IS NULL THEN NULL WHEN p = 0 THEN 0.0 ELSE round_even(p / pow(2, greatest(((floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + 1) <= abs(p) THEN 1 ELSE 0 END), -14) - 10), 0) * pow(2, greatest(((floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(p))) - CASE WHEN pow(2, floor(log2(abs(p)))) > abs(p) THEN 1 ELSE 0 END) + 1) <= abs(p) THEN 1 ELSE 0 END), -14) - 10) END) AS c5 FROM (SELECT quantile_cont(ph, 0.002) AS p FROM ctl)),
kept AS (SELECT ctl.*, c5.c5 FROM ctl, c5 WHERE ctl.ph > c5.c5)
SELECT bin_id, chromosome, start, ph AS proportion_half, c5 FROM kept
