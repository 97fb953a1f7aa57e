SELECT DISTINCT read_id, sample_id, channel, start_time, read_length, mean_qscore FROM seq_reads
WHERE read_length <= 15000 AND mean_qscore >= 10
