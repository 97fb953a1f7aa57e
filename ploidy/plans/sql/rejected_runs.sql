-- Runs whose parameters fail the run checks, with the first failing reason.
SELECT sample_id, reason FROM (
WITH v AS (
  SELECT sample_id, run_start, n_slices, runtime_hours, precalled, trim(timepoints) AS tp,
    regexp_full_match(trim(timepoints), '[0-9]+(\.[0-9]+)?,[0-9]+(\.[0-9]+)?') AS is_num
  FROM sample_runs),
v2 AS (
  SELECT *, CASE WHEN is_num THEN CAST(split_part(tp, ',', 1) AS DOUBLE) END AS a,
            CASE WHEN is_num THEN CAST(split_part(tp, ',', 2) AS DOUBLE) END AS b FROM v),
v3 AS (SELECT *, (tp = 'all' OR (is_num AND a < b)) AS tp_ok, (is_num AND a < b) AS is_pair FROM v2),
r AS (
  SELECT v3.*, CASE WHEN n_slices < 1 THEN 'n_slices' WHEN precalled AND n_slices > 1 THEN 'precalled'
                    WHEN NOT tp_ok THEN 'timepoints' END AS reason FROM v3),
t AS (
  SELECT s.sample_id, list_sort(list_distinct(list_filter(list_transform(string_split(COALESCE(s.meth_targets, ''), ','),
           lambda x: CASE trim(x) WHEN 'SturgeonT2T' THEN 't2t' WHEN 'Sturgeon38' THEN 'hg38' WHEN 'RapidCNS' THEN 'hg38' END),
           lambda x: x IS NOT NULL))) AS builds FROM sample_runs s)
SELECT r.sample_id, r.reason IS NULL AS ok, r.reason,
  CASE WHEN n_slices >= 1 THEN CAST(floor(runtime_hours * 3600.0 / n_slices) AS BIGINT) END AS slice_s,
  CASE WHEN is_pair THEN a END AS window_start_min, CASE WHEN is_pair THEN b END AS window_end_min, t.builds
FROM r JOIN t ON t.sample_id = r.sample_id
) WHERE NOT ok
