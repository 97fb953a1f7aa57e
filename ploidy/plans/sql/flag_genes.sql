WITH names AS (SELECT DISTINCT trim(gene, ' 	
') AS name FROM gene_catalog WHERE trim(gene, ' 	
') <> ''),
flags AS (
  SELECT c.bin_id, COALESCE(replace(replace(c.gene, '[', ''), ']', ''), '') AS gene_text FROM control_profile c),
flagged AS (
  SELECT f.*, EXISTS (SELECT 1 FROM names n WHERE regexp_matches(f.gene_text, '(^|[^A-Za-z0-9_])' || n.name || '($|[^A-Za-z0-9_])')) AS is_important FROM flags f)
SELECT bin_id, gene_text, is_important, CASE WHEN is_important THEN 'Important' ELSE gene_text END AS label FROM flagged
