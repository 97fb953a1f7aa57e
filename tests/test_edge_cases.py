"""Hand-made inputs with known answers, including odd rows (missing scores, ties, wrap-around)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ploidy.functions.exprs import half_round
from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.operators import focal as fc
from ploidy.operators import reads as rd

ALN = "qname string, sample_id string, time_slice int, flag int, rname string, pos bigint, mapq int, cigar string, aln_score int"
BINS = "bin_id bigint, bin_set string, bin_no int, chrom string, start bigint, `end` bigint"
PAIRS = "pair_line string, sample_id string, time_slice int"
CTL = "bin_id bigint, chromosome string, start bigint, stop bigint, reads double, proportion double, gene string"


def aln(spark, rows):
    full = [(q, s, 1, f, r, p, m, "10M" if r != "*" else "*", a) for q, s, f, r, p, m, a in rows]
    return spark.createDataFrame(full, ALN)


def test_score_and_quality_filter(spark):
    rows = [("a", "S", 0, "chr1", 10, 1, None), ("b", "S", 0, "chr1", 10, 1, 119), ("c", "S", 0, "chr1", 10, 1, 120),
            ("d", "S", 0, "chr1", 10, 0, 120)]
    kept = al.filter_alignments(aln(spark, rows)).select("qname").collect()
    assert [r.qname for r in kept] == ["c"]


def _bins(spark, rows, bin_set="5k"):
    return spark.createDataFrame([(i, bin_set, n, c, s, e) for i, (n, c, s, e) in enumerate(rows, start=100)], BINS)


def test_every_record_counts_and_position_is_zero_based(spark):
    bins = _bins(spark, [(1, "chr1", 0, 2000), (2, "chr1", 2000, 4000)])
    rows = [("r1", "S", 0, "chr1", 2001, 60, 200), ("r1", "S", 2048, "chr1", 2001, 60, 200),
            ("r1", "S", 2048, "chr1", 2001, 60, 200), ("r2", "S", 0, "chr1", 2000, 60, 200)]
    pairs = spark.createDataFrame([], PAIRS)
    counts = al.cnv_bin_counts(aln(spark, rows), pairs, bins, "5k").orderBy("bin_id").collect()
    assert [r.bincount for r in counts] == [1, 3]
    assert [r.ratio for r in counts] == [0.5, 1.5]


def test_zero_used_records_give_null_ratio_and_stats(spark):
    bins = _bins(spark, [(1, "chr1", 0, 10), (2, "chr1", 10, 20), (3, "chr1", 20, 30), (4, "chr1", 30, 40)])
    rows = [("x", "EMPTY", 4, "*", 0, 0, None), ("a", "S", 0, "chr1", 1, 60, 200), ("b", "S", 0, "chr1", 2, 60, 200),
            ("c", "S", 0, "chr1", 12, 60, 200), ("d", "S", 0, "chr1", 13, 60, 200), ("e", "S", 0, "chr1", 14, 60, 200),
            ("f", "S", 0, "chr2", 5, 60, 200), ("g", "S", 0, "chr1", 99, 60, 200)]
    pairs = spark.createDataFrame([], PAIRS)
    counts = al.cnv_bin_counts(aln(spark, rows), pairs, bins, "5k")
    empty = counts.where("sample_id = 'EMPTY'").collect()
    assert len(empty) == 4 and all(r.ratio is None and r.bincount == 0 for r in empty)
    stats = {r.sample_id: r for r in al.cnv_bin_stats(aln(spark, rows), pairs, bins, "5k").collect()}
    # counts 2, 3, 0, 0 -> median 1.0 -> 1; two records outside every bin
    assert stats["S"].median_bincount == 1 and stats["S"].total_reads == 5 and stats["S"].n_unbinned == 2
    assert stats["S"].n_empty_bins == 2 and stats["EMPTY"].total_reads == 0


def test_duplex_complement_excluded_once_first_id_kept(spark):
    bins = _bins(spark, [(1, "chr1", 0, 100)])
    rows = [("t1", "S", 0, "chr1", 5, 60, 200), ("c1", "S", 0, "chr1", 5, 60, 200), ("c1", "T", 0, "chr1", 5, 60, 200)]
    pairs = spark.createDataFrame([("t1 c1", "S", 1), ("t1 c1 ", "S", 2), ("  t1   c1", "S", 2), ("lonely", "S", 1)], PAIRS)
    kept = al.anti_duplex(aln(spark, rows), pairs).select("qname", "sample_id").collect()
    assert sorted((r.qname, r.sample_id) for r in kept) == [("c1", "T"), ("t1", "S")]
    ids = al.excluded_pair_ids(pairs).collect()
    assert [(r.read_id, r.first_slice, r.n_lines) for r in ids] == [("c1", 1, 3)]


def test_asof_lookup_ties_spill_and_wrap(spark):
    sizes = spark.createDataFrame([(1, "chr2", 1000), (2, "chr10", 1000), (3, "chr10", 500)], "line_no int, chrom string, length bigint")
    # offsets follow name order: chr10 (length 500, later line wins) then chr2 at 500
    bins = _bins(spark, [(1, "chr10", 100, 200), (2, "chr10", 100, 300), (3, "chr10", 300, 400), (4, "chr2", 200, 600)])
    rows = [("before_all", "S", 0, "chr10", 50, 60, 1),  # below every start -> last bin in order
            ("tie", "S", 0, "chr10", 150, 60, 1),  # equal starts -> larger bin_no
            ("past_end", "S", 0, "chr10", 450, 60, 1),  # past the last bin end of chr10 -> stays in it
            ("spill", "S", 0, "chr2", 100, 60, 1),  # before chr2's first bin -> last bin of chr10
            ("unmapped", "S", 4, "*", 0, 0, None), ("no_bins", "S", 0, "chrM", 10, 60, 1)]
    got = {r.qname: r.bin_id for r in bn.asof_bin_assign(aln(spark, rows), sizes, bins, "5k").collect()}
    assert got == {"before_all": 103, "tie": 101, "past_end": 102, "spill": 102}


def test_offsets_in_byte_order(spark):
    sizes = spark.createDataFrame([(1, "chr2", 10), (2, "chr10", 7), (3, "chr1", 5)], "line_no int, chrom string, length bigint")
    got = [(r.chrom, r.offset, r.genome_size) for r in bn.chrom_offsets(sizes).orderBy("offset").collect()]
    assert got == [("chr1", 0, 22), ("chr10", 5, 22), ("chr2", 12, 22)]


def test_half_round_against_numpy(spark):
    rng = np.random.default_rng(0)
    vals = list(np.concatenate([rng.uniform(1e-7, 1e3, 3000), [0.0, 1 / 3, 2049.0, 2.0**-24, 2.0**-14, 1.0, 2048.0, 0.1, 65504.0]]))
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    got = df.select("x", half_round("x").alias("h")).collect()
    for r in got:
        if r.x is None:
            assert r.h is None
        else:
            assert r.h == float(np.float16(r.x)), r.x


def _control(spark, rows):
    return spark.createDataFrame(rows, CTL)


def test_floor_is_strict(spark):
    rows = [(i, "chr1", i * 10, i * 10 + 10, 1.0, 0.5 if i < 3 else 1.0 + i / 100, None) for i in range(1000)]
    rows.append((5000, "chrX", 0, 10, 1.0, 9.0, None))
    ctl = _control(spark, rows)
    c5 = fc.floor_value(ctl)
    kept = fc.control_floor(ctl)
    assert c5 == 0.5
    assert kept.where("proportion_half <= 0.5").count() == 0 and kept.count() == 997


def test_gene_words(spark):
    ctl = _control(spark, [(1, "chr1", 0, 10, 1.0, 1.0, "[EGFR,MYCL]"), (2, "chr1", 10, 20, 1.0, 1.0, "MYC-AS1"),
                            (3, "chr1", 20, 30, 1.0, 1.0, "MYCN"), (4, "chr1", 30, 40, 1.0, 1.0, None),
                            (5, "chr1", 40, 50, 1.0, 1.0, "X,ABC-AS1"), (6, "chr1", 50, 60, 1.0, 1.0, "ABC-AS12")])
    cat = spark.createDataFrame([(" MYC",), ("EGFR ",), ("ABC-AS1",), ("",)], "gene string")
    got = {r.bin_id: (r.is_important, r.label) for r in fc.flag_genes(ctl, cat).collect()}
    assert got == {1: (True, "Important"), 2: (True, "Important"), 3: (False, "MYCN"), 4: (False, ""),
                   5: (True, "Important"), 6: (False, "ABC-AS12")}


def _ratios(spark, sample, chrom, ratios, gap_after=()):
    rows, start = [], 0
    for i, r in enumerate(ratios):
        stop = start + 100
        rows.append((sample, 10_000 + i, chrom, start, stop, r))
        start = stop + (50 if i in gap_after else 0)
    return spark.createDataFrame(rows, "sample_id string, bin_id bigint, chromosome string, start bigint, stop bigint, ratio double")


def test_islands_and_threshold(spark):
    vals = [1.0] * 15
    for i in (2, 3, 5, 8, 9, 10, 14):
        vals[i - 1] = 6.0
    vals[0] = 5.0  # exactly the threshold is not a hit
    runs = fc.focal_runs(fc.number_kept_bins(_ratios(spark, "S", "chr1", vals)))
    got = sorted((r.idx, r.run_start_idx, r.run_len) for r in runs.collect())
    assert got == [(2, 2, 2), (3, 2, 2), (8, 8, 3), (9, 8, 3), (10, 8, 3)]


def test_veto_needs_touching_hits(spark):
    # chr1: the two hits are consecutive kept bins but a dropped bin sat between them
    a = _ratios(spark, "S", "chr1", [1.0, 6.0, 6.0, 1.0], gap_after={1})
    # chr2: one touching pair plus a separate run elsewhere
    b = _ratios(spark, "S", "chr2", [6.0, 6.0, 1.0, 6.0, 6.0], gap_after={3})
    runs = fc.focal_runs(fc.number_kept_bins(a.unionByName(b)))
    got = {r.chromosome: (r.n_hits, r.kept) for r in fc.adjacency_veto(runs).collect()}
    assert got == {"chr1": (2, False), "chr2": (4, True)}


def test_flank_starts_at_first_row(spark):
    vals = [1.0] * 30
    vals[2] = vals[3] = 7.0
    numbered = fc.number_kept_bins(_ratios(spark, "S", "chr1", vals))
    runs = fc.focal_runs(numbered)
    flagged = spark.createDataFrame([(10_000 + i, i == 3) for i in range(30)], "bin_id bigint, is_important boolean")
    rows = fc.focal_flanks(numbered, runs, flagged).orderBy("idx").collect()
    assert rows[0].idx == 1 and rows[-1].idx == 4 + 9
    assert [r.idx for r in rows if r.is_label] == [4]


def test_constant_chromosome_has_null_z(spark):
    df = _ratios(spark, "S", "chr1", [2.0, 2.0, 2.0])
    from ploidy.operators.focal import _zscore

    assert all(r.z is None for r in df.select(_zscore("ratio", ["sample_id", "chromosome"]).alias("z")).collect())


RUNS = "sample_id string, is_control boolean, run_start timestamp, runtime_hours double, n_slices int, timepoints string, precalled boolean, meth_targets string"
READS = "read_id string, sample_id string, channel int, start_time timestamp, duration_s double, read_length bigint, mean_qscore double, listed_at timestamp"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _reads(spark, rows):
    return spark.createDataFrame(
        [(rid, s, 1, T0 + dt.timedelta(seconds=sec), 1.0, length, q, T0 + dt.timedelta(seconds=sec + lag))
         for rid, s, sec, length, q, lag in rows],
        READS,
    )


def test_slices_event_time(spark):
    runs = spark.createDataFrame([("S", False, T0, 0.3, 4, "all", False, None)], RUNS)
    reads = _reads(spark, [("a", "S", 269, 10, 12.0, 1), ("b", "S", 270, 10, 12.0, 1), ("c", "S", 1079, 10, 12.0, 1),
                           ("d", "S", 1080, 10, 12.0, 1), ("e", "S", -1, 10, 12.0, 1), ("a", "S", 269, 10, 12.0, 1)])
    got = {r.read_id: r.slice for r in rd.slice_schedule(reads, runs).collect()}
    assert got == {"a": 1, "b": 2, "c": 4}


def test_minute_window_half_open(spark):
    runs = spark.createDataFrame([("S", False, T0, 1.0, 4, " 10,50", False, None), ("R", False, T0, 1.0, 4, "50,10", False, None)], RUNS)
    reads = _reads(spark, [("a", "S", 599.4, 1, 1.0, 0), ("b", "S", 600, 1, 1.0, 0), ("c", "S", 2999.4, 1, 1.0, 0),
                           ("d", "S", 3000, 1, 1.0, 0), ("e", "R", 1200, 1, 1.0, 0)])
    got = sorted(r.read_id for r in rd.time_range_reads(reads, runs).collect())
    assert got == ["b", "c"]


def test_run_config_reasons(spark):
    runs = spark.createDataFrame(
        [("A", False, T0, 0.3, 0, "all", False, None), ("B", False, T0, 0.3, 4, "all", True, "RapidCNS, SturgeonT2T"),
         ("C", False, T0, 0.3, 4, "ten", False, "Sturgeon38,foo"), ("D", False, T0, 0.3, 1, "5", True, None),
         ("E", False, T0, 0.3, 4, " 1.5,20", False, "SturgeonT2T,RapidCNS,Sturgeon38")],
        RUNS,
    )
    got = {r.sample_id: (r.ok, r.reason, r.slice_s, r.window_start_min, list(r.builds)) for r in rd.validate_run_configs(runs).collect()}
    assert got == {
        "A": (False, "n_slices", None, None, []),
        "B": (False, "precalled", 270, None, ["hg38", "t2t"]),
        "C": (False, "timepoints", 270, None, ["hg38"]),
        "D": (False, "timepoints", 1080, None, []),
        "E": (True, None, 270, 1.5, ["hg38", "t2t"]),
    }


def test_snapshots_count_each_id_once(spark):
    runs = spark.createDataFrame([("S", False, T0, 0.3, 4, "all", False, None)], RUNS)
    reads = _reads(spark, [("a", "S", 10, 100, 12.0, 5), ("a", "S", 10, 100, 12.0, 5), ("b", "S", 300, None, 12.0, 300),
                           ("c", "S", 100, 50, 12.0, 5000)])
    got = {(r.snapshot): (r.new_ids, r.listed_bases) for r in rd.incremental_read_ids(reads, runs).collect()}
    assert got == {1: (1, 100), 2: (0, 0), 3: (1, 0), 4: (0, 0)}
    late = rd.unseen_late_reads(reads, runs).collect()[0]
    assert (late.n_unseen, late.n_started_after_end, late.max_delay_s) == (1, 0, 5000.0)


def test_n50_and_median_quality(spark):
    runs = spark.createDataFrame([("S", False, T0, 1.0, 1, "all", False, None)], RUNS)
    reads = _reads(spark, [("a", "S", 1, 2, 10.0, 0), ("b", "S", 2, 3, 20.0, 0), ("c", "S", 3, 4, None, 0),
                           ("d", "S", 4, 10, 30.0, 0), ("e", "S", 5, None, 40.0, 0)])
    r = rd.read_yield_summary(reads, runs).collect()[0]
    # bases 19: reads >= 10 hold 10 >= 9.5 -> N50 10; median of 10, 20, 30, 40 is 25
    assert (r.n_reads, r.total_bases, r.n50, r.median_q) == (5, 19, 10, 25.0)


def test_reads_in_list_and_invalid_runs_raise(spark):
    reads = spark.createDataFrame([("a", "S1"), ("b", "S1"), ("a", "S1"), ("c", "S2")], "read_id string, sample_id string")
    ids = spark.createDataFrame([("a",), ("a",), ("c",), ("z",)], "read_id string")
    got = sorted(tuple(r) for r in rd.reads_in_list(reads, ids).collect())
    assert got == [("a", "S1"), ("a", "S1"), ("c", "S2")]
    # made-up run rows: one usable, one with a reversed minute window
    runs = spark.createDataFrame(
        [("S1", False, "2026-03-01 10:00:00", 0.3, 4, "all", False, None),
         ("S2", False, "2026-03-01 10:00:00", 0.3, 4, "9,3", False, None)],
        "sample_id string, is_control boolean, run_start string, runtime_hours double, n_slices int, "
        "timepoints string, precalled boolean, meth_targets string",
    ).withColumn("run_start", F.to_timestamp("run_start"))
    with pytest.raises(ValueError, match="S2 \\(timepoints\\)"):
        rd.require_valid_runs(runs)
    rd.require_valid_runs(runs.where("sample_id = 'S1'"))
