"""Readers and writers for the plain-text files of a sequencing run.

SAM alignment records, chromosome sizes, bin BED files, bin-count tables and their stats,
GC tables, bad-bin lists, the control profile and gene catalogue CSVs, read-id lists, and
the segment and report tables of the copy-number and focal jobs.

Every reader is a Spark text or CSV scan followed by column expressions, so a folder or
glob of many large files (SAM records, read lists) is read split by split in parallel.
Only the small single-file dimension files whose meaning depends on line order (bins,
chromosome sizes, bad bins, GC and control rows) get line numbers; those numbers come
from the scan order of one file and are not defined across several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# SAM mandatory columns, in file order (SAM specification, section 1.4).
SAM_COLUMNS = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")

ALIGNMENT_COLUMNS = ("qname", "sample_id", "time_slice", "flag", "rname", "pos", "mapq", "cigar", "aln_score")


def _fields(value: str = "value") -> Column:
    return F.split(F.trim(F.col(value)), r"\s+")


def _at(arr: Column, i: int) -> Column:
    """0-based field ``i`` of an array, null when the line is shorter."""
    return F.try_element_at(arr, F.lit(i + 1))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines of one small text file with their 1-based line number among them."""
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    order = Window.orderBy(F.monotonically_increasing_id())
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "value")


def part_number(pattern: str) -> Column:
    """Integer captured by the first group of ``pattern`` in the path of the row's file."""
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).try_cast("int")


# ---------------------------------------------------------------- SAM records


def sam_tag(tags: Column, name: str) -> Column:
    """Value text of optional field ``name`` (``NAME:TYPE:VALUE``), null when absent."""
    hit = F.try_element_at(F.filter(tags, lambda t: t.startswith(f"{name}:")), F.lit(1))
    return F.regexp_extract(hit, r"^[^:]*:[^:]*:(.*)$", 1)


def read_sam(
    spark: SparkSession, path: str | list[str], sample_id: str | None = None, part_pattern: str | None = None
) -> DataFrame:
    """SAM text records as alignment rows (header lines dropped; headerless files are fine).

    ``aln_score`` is the ``AS`` tag (null when missing). ``sample_id`` is the given name, else
    the ``RG`` tag. ``time_slice`` is the number ``part_pattern`` (a regex with one group,
    e.g. ``r"/part(\\d+)/"``) captures from each file's path, so the part files of a run are
    gathered in one scan; null without a pattern.
    """
    lines = spark.read.text(path)
    if part_pattern is not None:
        part = part_number(part_pattern)
    elif "time_slice" in lines.columns:  # folders written with ``part_column="time_slice"``
        part = F.col("time_slice").try_cast("int")
    else:
        part = F.lit(None).cast("int")
    lines = lines.select("value", part.alias("time_slice"))
    body = lines.where(~F.col("value").startswith("@") & (F.length("value") > 0))
    f = F.split(F.col("value"), "\t")
    tags = F.slice(f, 12, F.greatest(F.size(f) - 11, F.lit(1)))
    rec = body.select(*[_at(f, i).alias(c) for i, c in enumerate(SAM_COLUMNS[:6])], tags.alias("_tags"), "time_slice")
    sample = F.lit(sample_id) if sample_id is not None else sam_tag(F.col("_tags"), "RG")
    return rec.select(
        "qname",
        sample.alias("sample_id"),
        "time_slice",
        F.col("flag").try_cast("int").alias("flag"),
        "rname",
        F.col("pos").try_cast("bigint").alias("pos"),
        F.col("mapq").try_cast("int").alias("mapq"),
        "cigar",
        sam_tag(F.col("_tags"), "AS").try_cast("int").alias("aln_score"),
    )


def read_sam_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header lines (``@HD``, ``@SQ``, ``@RG``, ``@PG``, ``@CO``) of SAM files."""
    return spark.read.text(path).where(F.col("value").startswith("@"))


def sam_header(chrom_sizes: DataFrame, sort_order: str = "unknown") -> DataFrame:
    """``@HD`` and one ``@SQ`` line per chromosome (the later line wins for a repeated name)."""
    last = Window.partitionBy("chrom").orderBy(F.col("line_no").desc())
    sq = (
        chrom_sizes.withColumn("_r", F.row_number().over(last))
        .where("_r = 1")
        .select(F.col("line_no").alias("_o"), F.format_string("@SQ\tSN:%s\tLN:%d", "chrom", "length").alias("value"))
    )
    hd = chrom_sizes.sparkSession.createDataFrame([(0, f"@HD\tVN:1.6\tSO:{sort_order}")], "_o int, value string")
    return hd.unionByName(sq)


def sam_line() -> Column:
    """SAM text line of an alignment row; ``AS`` and ``RG`` tags carry score and sample."""
    return F.concat_ws(
        "\t",
        "qname",
        F.col("flag").cast("string"),
        "rname",
        F.col("pos").cast("string"),
        F.col("mapq").cast("string"),
        "cigar",
        F.lit("*"),
        F.lit("0"),
        F.lit("0"),
        F.lit("*"),
        F.lit("*"),
        F.when(F.col("aln_score").isNotNull(), F.format_string("AS:i:%d", "aln_score")),
        F.when(F.col("sample_id").isNotNull(), F.concat(F.lit("RG:Z:"), "sample_id")),
    )


def write_sam(records: DataFrame, path: str, header: DataFrame | None = None, part_column: str | None = None) -> None:
    """Write alignment rows as headerless SAM part files under ``path`` (which must not exist).

    With ``part_column`` (e.g. ``time_slice``) every part gets its own ``<part_column>=N``
    folder, which Spark's reader turns back into a column. The header, when given, goes to
    ``path/_header`` (ignored by Spark readers); header followed by the parts in name order
    is one valid SAM file.
    """
    out = records.select(sam_line().alias("value"), *([F.col(part_column)] if part_column else []))
    writer = out.write.option("lineSep", "\n")
    if part_column:
        writer = writer.partitionBy(part_column)
    writer.text(path)
    if header is not None:
        header.orderBy("_o").select("value").coalesce(1).write.text(f"{path}/_header")


# ---------------------------------------------------------------- genome dimension files


def read_chrom_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Chromosome sizes file: name and length in the first two whitespace columns, extra ignored."""
    f = _fields()
    return numbered_lines(spark, path).select(
        "line_no", _at(f, 0).alias("chrom"), _at(f, 1).try_cast("bigint").alias("length")
    )


def read_bins_bed(spark: SparkSession, path: str, bin_set: str, first_bin_id: int = 0) -> DataFrame:
    """Bin BED file: chromosome, 0-based start and exclusive end in the first three columns.

    ``bin_no`` is the 1-based line; ``bin_id`` = ``first_bin_id + bin_no - 1``.
    """
    f = _fields()
    return numbered_lines(spark, path).select(
        (F.lit(first_bin_id) + F.col("line_no") - 1).cast("bigint").alias("bin_id"),
        F.lit(bin_set).alias("bin_set"),
        F.col("line_no").alias("bin_no"),
        _at(f, 0).alias("chrom"),
        _at(f, 1).try_cast("bigint").alias("start"),
        _at(f, 2).try_cast("bigint").alias("end"),
    )


def read_bed(spark: SparkSession, path: str) -> DataFrame:
    """Any whitespace-separated BED-like file, all fields kept as text in an array."""
    return numbered_lines(spark, path).select("line_no", _fields().alias("fields"))


def read_bad_bins(spark: SparkSession, path: str, bin_set: str) -> DataFrame:
    """Bad-bin list: one 1-based bin line number per line."""
    return spark.read.text(path).where(F.length(F.trim("value")) > 0).select(
        F.lit(bin_set).alias("bin_set"), F.trim("value").try_cast("int").alias("bin_no")
    )


def read_gc_table(spark: SparkSession, path: str) -> DataFrame:
    """GC table whose header names every column but the first (the row names).

    Columns: ``row_name`` then the header names with dots turned into underscores, all text
    except ``gc_content`` (double). Rows keep their file order in ``line_no``.
    """
    lines = numbered_lines(spark, path)
    header = lines.where("line_no = 1").first()
    names = [n.replace(".", "_") for n in header["value"].split()]
    f = _fields()
    cols = [(F.col("line_no") - 1).cast("int").alias("line_no"), _at(f, 0).alias("row_name")]
    for i, n in enumerate(names):
        c = _at(f, i + 1)
        cols.append((c.try_cast("double") if n == "gc_content" else c).alias(n))
    return lines.where("line_no > 1").select(*cols)


def read_control_profile(spark: SparkSession, csv_path: str, bed_path: str | None = None) -> DataFrame:
    """Control depth CSV (header, six columns) with genes optionally glued from a BED by line.

    The CSV columns are renamed to chromosome, start, stop, reads, proportion, gene; with
    ``bed_path`` the gene column is replaced by the fourth BED field of the same line.
    """
    raw = spark.read.option("header", True).csv(csv_path)
    names = ["chromosome", "start", "stop", "reads", "proportion", "gene"]
    typed = raw.toDF(*names).select(
        "chromosome",
        F.col("start").try_cast("bigint").alias("start"),
        F.col("stop").try_cast("bigint").alias("stop"),
        F.col("reads").try_cast("double").alias("reads"),
        F.col("proportion").try_cast("double").alias("proportion"),
        "gene",
        F.monotonically_increasing_id().alias("_m"),
    )
    typed = typed.withColumn("line_no", F.row_number().over(Window.orderBy("_m")).cast("int")).drop("_m")
    if bed_path is None:
        return typed
    genes = read_bed(spark, bed_path).select("line_no", F.try_element_at("fields", F.lit(4)).alias("_bed_gene"))
    return typed.join(genes, "line_no", "left").select(
        "chromosome", "start", "stop", "reads", "proportion", F.col("_bed_gene").alias("gene"), "line_no"
    )


def read_gene_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Gene catalogue CSV with a header; every column kept, ``Gene`` exposed as ``gene``."""
    raw = spark.read.option("header", True).csv(path)
    return raw.withColumnRenamed("Gene", "gene")


# ---------------------------------------------------------------- read lists


def read_id_list(spark: SparkSession, path: str | list[str], part_pattern: str | None = None) -> DataFrame:
    """Read-id list files, one id per line; optionally the part number from each file's path."""
    lines = spark.read.text(path)
    cols = [F.trim("value").alias("read_id")]
    if part_pattern is not None:
        cols.append(part_number(part_pattern).alias("part_no"))
    return lines.select(*cols).where(F.length("read_id") > 0)


def write_id_list(ids: DataFrame, path: str, by: list[str] | None = None) -> None:
    """One id per line under ``path`` (which must not exist), one folder per ``by`` value."""
    writer = ids.select("read_id", *(by or [])).write
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


# ---------------------------------------------------------------- bin-count files


def read_bin_counts(spark: SparkSession, path: str, sample_id: str | None = None) -> DataFrame:
    """Bin-count table: chrom, start, end, count, ratio; tab separated, no header."""
    raw = spark.read.option("sep", "\t").schema(
        "chrom string, start bigint, end bigint, bincount bigint, ratio double"
    ).csv(path)
    return raw if sample_id is None else raw.select(F.lit(sample_id).alias("sample_id"), "*")


def bin_count_lines(counts: DataFrame) -> DataFrame:
    """``chrom start end count ratio`` lines, ratio printed with six decimals (``nan`` when null)."""
    ratio = F.when(F.col("ratio").isNull(), F.lit("nan")).otherwise(F.format_string("%f", "ratio"))
    return counts.select(
        "sample_id",
        "bin_id",
        F.format_string("%s\t%d\t%d\t%d", "chrom", "start", "end", "bincount").alias("_left"),
        ratio.alias("_ratio"),
    ).select("sample_id", "bin_id", F.concat_ws("\t", "_left", "_ratio").alias("value"))


def write_bin_counts(counts: DataFrame, path: str) -> None:
    """One bin-count folder per sample under ``path`` (which must not exist), lines in bin order.

    Rows are range-partitioned on (sample, bin) and sorted inside each partition, so the
    part files of a sample, read in name order, list its bins in input order.
    """
    (
        bin_count_lines(counts)
        .repartitionByRange("sample_id", "bin_id")
        .sortWithinPartitions("sample_id", "bin_id")
        .select("sample_id", "value")
        .write.partitionBy("sample_id")
        .text(path)
    )


def write_bin_stats(stats: DataFrame, path: str) -> None:
    """Two lines per sample: ``total reads: N`` and ``median bin count: M``."""
    lines = F.array(
        F.format_string("total reads: %d", "total_reads"), F.format_string("median bin count: %d", "median_bincount")
    )
    stats.select("sample_id", F.posexplode(lines).alias("_i", "value")).repartition("sample_id").sortWithinPartitions(
        "sample_id", "_i"
    ).select("sample_id", "value").write.partitionBy("sample_id").text(path)


def write_table(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Tab-separated table with a header line, no quotes (segment, per-bin and report tables)."""
    writer = df.write.option("sep", "\t").option("header", True).option("quote", "")
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


# ---------------------------------------------------------------- basecalled reads and modification calls


def read_basecalled_sam(spark: SparkSession, path: str | list[str], sample_id: str) -> DataFrame:
    """Unaligned basecaller SAM records as read rows (the ``seq_reads`` columns it carries).

    Start time from the ``st`` tag (ISO-8601 text), channel from ``ch``, duration from ``du``,
    mean quality from ``qs``; read length is the length of SEQ. A read written twice gives
    two rows, as a repeated listing does.
    """
    body = spark.read.text(path).where(~F.col("value").startswith("@") & (F.length("value") > 0))
    f = F.split(F.col("value"), "\t")
    tags = F.slice(f, 12, F.greatest(F.size(f) - 11, F.lit(1)))
    rec = body.select(_at(f, 0).alias("read_id"), _at(f, 9).alias("_seq"), tags.alias("_tags"))
    seq = F.col("_seq")
    return rec.select(
        "read_id",
        F.lit(sample_id).alias("sample_id"),
        sam_tag(F.col("_tags"), "ch").try_cast("int").alias("channel"),
        F.try_to_timestamp(sam_tag(F.col("_tags"), "st")).alias("start_time"),
        sam_tag(F.col("_tags"), "du").try_cast("double").alias("duration_s"),
        F.when((seq != "*") & seq.isNotNull(), F.length(seq)).cast("bigint").alias("read_length"),
        sam_tag(F.col("_tags"), "qs").try_cast("double").alias("mean_qscore"),
    )


def read_mod_call_table(
    spark: SparkSession,
    path: str | list[str],
    sample_id: str,
    ref_build: str,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Per-read, per-position modification calls from a tab-separated table with a header.

    ``columns`` maps this table's names (read_id, chrom, ref_pos, strand, mod_code,
    call_prob, is_primary) to the file's header names; by default the names of a common
    call-extraction layout are used. Rows without a reference position (calls on soft-clipped
    or unaligned bases, written as -1) are dropped; non-primary calls stay, marked.
    """
    names = {
        "read_id": "read_id",
        "chrom": "chrom",
        "ref_pos": "ref_position",
        "strand": "ref_strand",
        "mod_code": "mod_code",
        "call_prob": "mod_qual",
        "is_primary": None,
    }
    names.update(columns or {})
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    primary = F.col(names["is_primary"]).try_cast("boolean") if names["is_primary"] else F.lit(True)
    out = raw.select(
        F.col(names["read_id"]).alias("read_id"),
        F.lit(sample_id).alias("sample_id"),
        F.lit(ref_build).alias("ref_build"),
        F.col(names["chrom"]).alias("chrom"),
        F.col(names["ref_pos"]).try_cast("bigint").alias("ref_pos"),
        F.col(names["strand"]).alias("strand"),
        F.col(names["mod_code"]).alias("mod_code"),
        F.col(names["call_prob"]).try_cast("double").alias("call_prob"),
        primary.alias("is_primary"),
    )
    return out.where((F.col("ref_pos") >= 0) & F.col("chrom").isNotNull() & (F.col("chrom") != "."))
