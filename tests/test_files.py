"""Text-file readers and writers: exact round trips from the tables and small hand-made files."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.sources import files
from ploidy.sources.tables import Tables
from ploidy.testing import diff_frames


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ploidy-files-")


def _write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_sam_round_trip_keeps_every_record(spark, small_dir):
    t = Tables(spark, small_dir)
    records = t.alignments.select(*files.ALIGNMENT_COLUMNS)
    out = os.path.join(_scratch(), "sam")
    files.write_sam(records, out, header=files.sam_header(t.chrom_sizes), part_column="time_slice")
    back = files.read_sam(spark, out).select(*files.ALIGNMENT_COLUMNS)
    assert diff_frames(back.toPandas(), records.toPandas()) is None
    header = files.read_sam_header(spark, f"{out}/_header").toPandas()["value"].tolist()
    assert header[0].startswith("@HD")
    n_chroms = t.chrom_sizes.select("chrom").distinct().count()
    assert sum(h.startswith("@SQ") for h in header) == n_chroms


def test_sam_parts_gathered_with_part_number(spark):
    # made-up records: a header, a record without AS, AS after another tag, an unmapped record
    root = _scratch()
    _write_text(
        f"{root}/part1/run_hg19_filt.sam",
        "@HD\tVN:1.6\n@SQ\tSN:chr1\tLN:1000\n"
        "r1\t0\tchr1\t100\t60\t10M\t*\t0\t0\tACGTACGTAC\t*\tAS:i:150\n"
        "r2\t16\tchr1\t200\t5\t10M\t*\t0\t0\t*\t*\tNM:i:2\n",
    )
    _write_text(
        f"{root}/part2/run_hg19_filt.sam",
        "r3\t0\tchr1\t300\t30\t10M\t*\t0\t0\t*\t*\tNM:i:0\tAS:i:-4\n"
        "r4\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\n",
    )
    got = files.read_sam(spark, f"{root}/part*/*.sam", sample_id="S1", part_pattern=r"/part(\d+)/").toPandas()
    got = got.sort_values("qname").reset_index(drop=True)
    assert got["qname"].tolist() == ["r1", "r2", "r3", "r4"]
    assert got["time_slice"].tolist() == [1, 1, 2, 2]
    assert got["aln_score"].tolist()[0] == 150 and pd.isna(got["aln_score"][1]) and got["aln_score"][2] == -4
    assert pd.isna(got["aln_score"][3]) and got["rname"][3] == "*" and got["pos"][3] == 0
    assert set(got["sample_id"]) == {"S1"}


def test_chrom_sizes_file_later_line_wins(spark):
    # made-up sizes file: extra column, repeated name, blank line
    path = _write_text(os.path.join(_scratch(), "sizes.txt"), "chr2\t500\textra\nchr1 1000\n\nchr2\t700\n")
    sizes = files.read_chrom_sizes(spark, path)
    assert [tuple(r) for r in sizes.orderBy("line_no").collect()] == [(1, "chr2", 500), (2, "chr1", 1000), (3, "chr2", 700)]
    clean = {r.chrom: r.length for r in bn.clean_chrom_sizes(sizes).collect()}
    assert clean == {"chr1": 1000, "chr2": 700}


def test_bins_bed_round_trip(spark, small_dir):
    bins = Tables(spark, small_dir).genome_bins.where("bin_set = '5k'")
    out = os.path.join(_scratch(), "bins")
    lines = bins.orderBy("bin_no").select(F.format_string("%s\t%d\t%d", "chrom", "start", "end").alias("value"))
    lines.coalesce(1).write.text(out)
    first = bins.agg(F.min("bin_id")).first()[0]
    back = files.read_bins_bed(spark, out, "5k", first_bin_id=first)
    want = bins.select("bin_set", "bin_no", "chrom", "start", "end")
    assert diff_frames(back.select(*want.columns).toPandas(), want.toPandas()) is None


def test_bin_count_file_round_trip_in_bin_order(spark, small_dir):
    t = Tables(spark, small_dir)
    counts = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, "5k")
    out = os.path.join(_scratch(), "counts")
    files.write_bin_counts(counts, out)
    want = counts.orderBy("sample_id", "bin_id").toPandas()
    for sid, g in want.groupby("sample_id"):
        folder = f"{out}/sample_id={sid}"
        text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
        rows = [line.split("\t") for line in text.splitlines()]
        assert [(r[0], int(r[1]), int(r[2]), int(r[3])) for r in rows] == list(
            zip(g["chrom"], g["start"], g["end"], g["bincount"])
        )
        ratios = [float(r[4]) for r in rows]
        assert all(abs(a - round(b, 6)) < 1e-9 for a, b in zip(ratios, g["ratio"].fillna(float("nan"))) if b == b)
        back = files.read_bin_counts(spark, folder, sid).toPandas()
        assert len(back) == len(g) and back["bincount"].sum() == g["bincount"].sum()


def test_bin_stats_lines(spark, small_dir):
    t = Tables(spark, small_dir)
    stats = al.cnv_bin_stats(t.alignments, t.duplex_pairs, t.genome_bins, "5k")
    out = os.path.join(_scratch(), "stats")
    files.write_bin_stats(stats, out)
    for r in stats.collect():
        folder = f"{out}/sample_id={r.sample_id}"
        text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
        assert text.splitlines() == [f"total reads: {r.total_reads}", f"median bin count: {r.median_bincount}"]


def test_gc_table_header_one_field_short(spark):
    # made-up GC table: the header names all columns except the row names
    path = _write_text(
        os.path.join(_scratch(), "gc.txt"),
        "gc.content chrom.arm\nchr1_0 0.41 1p\nchr1_5000 NA 1p\nchr13_0 0.38 13q\n",
    )
    got = files.read_gc_table(spark, path).orderBy("line_no").toPandas()
    assert got.columns.tolist() == ["line_no", "row_name", "gc_content", "chrom_arm"]
    assert got["line_no"].tolist() == [1, 2, 3]
    assert got["gc_content"][0] == 0.41 and pd.isna(got["gc_content"][1])
    assert got["chrom_arm"].tolist() == ["1p", "1p", "13q"]


def test_control_profile_genes_glued_by_line(spark):
    # made-up control CSV and gene BED of the same bins
    root = _scratch()
    csv = _write_text(
        f"{root}/Template.csv",
        "chrom,from,to,count,prop,genes\nchr1,0,100,10,1.0,\nchr1,100,200,0,0.0,X\nchr2,0,100,5,,\n",
    )
    bed = _write_text(f"{root}/template.bed", "chr1 0 100 [A,B]\nchr1 100 200\nchr2 0 100 C\n")
    got = files.read_control_profile(spark, csv, bed).orderBy("line_no").toPandas()
    assert got["chromosome"].tolist() == ["chr1", "chr1", "chr2"]
    assert got["gene"].tolist()[0] == "[A,B]" and pd.isna(got["gene"][1]) and got["gene"][2] == "C"
    assert pd.isna(got["proportion"][2]) and got["reads"].tolist() == [10.0, 0.0, 5.0]


def test_bad_bins_and_id_lists(spark):
    root = _scratch()
    bad = _write_text(f"{root}/bad.txt", "212\n213\n\n 553\n")
    assert sorted(r.bin_no for r in files.read_bad_bins(spark, bad, "5k").collect()) == [212, 213, 553]
    ids = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "read_id string, part_no int")
    files.write_id_list(ids, f"{root}/ids", by=["part_no"])
    back = files.read_id_list(spark, f"{root}/ids/part_no=*/*.txt", part_pattern=r"part_no=(\d+)")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 1), ("c", 2)]


def test_basecalled_reads_from_tags(spark):
    # made-up basecaller records: tags in any order, one without quality, one without sequence
    path = _write_text(
        os.path.join(_scratch(), "calls", "reads.sam"),
        "@HD\tVN:1.6\n"
        "a1\t4\t*\t0\t0\t*\t*\t0\t0\tACGTA\t*\tqs:i:12\tch:i:7\tdu:f:1.5\tst:Z:2026-03-01T10:00:05.250+00:00\n"
        "a2\t4\t*\t0\t0\t*\t*\t0\t0\tACG\t*\tst:Z:2026-03-01T10:01:00+00:00\tch:i:8\n"
        "a3\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\tch:i:9\n",
    )
    got = files.read_basecalled_sam(spark, path, "S9").orderBy("read_id").toPandas()
    assert got["read_id"].tolist() == ["a1", "a2", "a3"]
    assert got["channel"].tolist() == [7, 8, 9]
    assert got["read_length"][0] == 5 and got["read_length"][1] == 3 and pd.isna(got["read_length"][2])
    assert got["mean_qscore"][0] == 12.0 and pd.isna(got["mean_qscore"][1])
    assert str(got["start_time"][0]) == "2026-03-01 10:00:05.250000" and pd.isna(got["start_time"][2])


def test_mod_call_table_keeps_aligned_calls(spark):
    # made-up call table: one call on a soft-clipped base (-1), one unaligned ('.')
    path = _write_text(
        os.path.join(_scratch(), "mods", "calls.tsv"),
        "read_id\tforward_read_position\tref_position\tchrom\tref_strand\tmod_code\tmod_qual\n"
        "r1\t5\t1000\tchr1\t+\tm\t0.91\n"
        "r1\t5\t1000\tchr1\t+\th\t0.05\n"
        "r1\t2\t-1\tchr1\t+\tm\t0.50\n"
        "r2\t9\t-1\t.\t.\tm\t0.70\n",
    )
    got = files.read_mod_call_table(spark, path, "S1", "hg38").orderBy("mod_code").toPandas()
    assert got[["read_id", "ref_pos", "mod_code"]].values.tolist() == [["r1", 1000, "h"], ["r1", 1000, "m"]]
    assert got["is_primary"].all() and got["call_prob"].tolist() == [0.05, 0.91]
