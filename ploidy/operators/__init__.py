"""DataFrame operators: bins, alignments, focal calling, copy number, reads, methylation."""
