WITH m AS (SELECT sample_id, qname, count(*) AS n_records FROM alignments WHERE (flag & 4) = 0 GROUP BY ALL),
dr AS (SELECT DISTINCT read_id, sample_id, read_length FROM seq_reads)
SELECT dr.read_id, dr.sample_id, dr.read_length, m.n_records FROM dr JOIN m ON m.sample_id = dr.sample_id AND m.qname = dr.read_id
