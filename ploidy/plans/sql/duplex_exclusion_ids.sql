WITH excl AS (
  SELECT sample_id, string_split_regex(trim(pair_line), ' +')[2] AS read_id, time_slice
  FROM duplex_pairs WHERE len(string_split_regex(trim(pair_line), ' +')) >= 2)
SELECT sample_id, read_id, min(time_slice) AS first_slice, count(*) AS n_lines FROM excl GROUP BY ALL
