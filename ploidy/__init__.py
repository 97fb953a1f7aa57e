"""ploidy: copy-number and methylation analytics for nanopore sequencing cohorts on Spark.

Alignment records, basecalled reads and base-modification calls are large distributed
tables; genome bins, GC content, the control profile, probes and the gene catalogue are small
fixed dimension tables joined by key. Per-sample statistics (GC regression, segmentation,
segment merging) run as grouped maps whose groups hold one sample's bins.
"""

__version__ = "0.1.0"
