SELECT bin_id, proportion, (CASE WHEN proportion IS NULL THEN NULL WHEN proportion = 0 THEN 0.0 ELSE round_even(proportion / pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10), 0) * pow(2, greatest(((floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + CASE WHEN pow(2, (floor(log2(abs(proportion))) - CASE WHEN pow(2, floor(log2(abs(proportion)))) > abs(proportion) THEN 1 ELSE 0 END) + 1) <= abs(proportion) THEN 1 ELSE 0 END), -14) - 10) END) AS proportion_half FROM control_profile
