SELECT sample_id, rname, pos, flag, qname,
  row_number() OVER (PARTITION BY sample_id ORDER BY (rname = '*'), rname, pos, flag, qname) AS rank
FROM alignments
