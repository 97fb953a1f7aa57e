"""From the text files of run folders to the cohort's bin counts, at once or while the files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ploidy.operators import alignments as al
from ploidy.operators import reads as rd
from ploidy.plans.genome import read_by_sample
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path
from ploidy.streaming import live as lv

SAM_FIELDS = 11
# Run, kind (reads, hg19 or pairs) and time slice in the path of a part file: <run>/<kind>/part<slice>.<ending>
PART_PATH = r"/([^/]+)/([^/]+)/part0*(\d+)\.[^/]*$"
INSIDE_PARTIAL = T.StructType([T.StructField("sample_id", T.StringType()), T.StructField("qname", T.StringType())])


def _tag(fields: Column, name: str) -> Column:
    """Text of a SAM tag, wherever it stands after the fixed fields; null when it is missing."""
    found = F.filter(F.slice(fields, SAM_FIELDS + 1, F.greatest(F.size(fields), F.lit(1))), lambda t: t.startswith(f"{name}:"))
    return F.regexp_extract(F.try_element_at(found, F.lit(1)), "^..:.:(.*)$", 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Fields of the SAM lines in ``line``, without headers. ``reason`` says why a line can't be used."""
    split = lines.where(~F.col("line").startswith("@")).withColumn("_f", F.split("line", "\t"))
    field = lambda i: F.try_element_at("_f", F.lit(i))
    rows = split.select(
        "sample_id", "time_slice", "kind", "line", field(1).alias("qname"), field(2).try_cast("int").alias("flag"), field(3).alias("rname"),
        field(4).try_cast("long").alias("pos"), field(5).try_cast("int").alias("mapq"), _tag(F.col("_f"), "AS").try_cast("int").alias("aln_score"),
        _tag(F.col("_f"), "st").try_cast("timestamp").alias("start_time"), F.size("_f").alias("_n"),
    )
    numbers = F.col("flag").isNotNull() & F.col("pos").isNotNull() & F.col("mapq").isNotNull()
    return rows.withColumn("reason", F.when(F.col("_n") < SAM_FIELDS, "fields").when(~numbers, "number")).drop("_n")


def run_folders_to_cohort(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Count the alignments of every usable run folder into both bin sets.

    Writes four tables under ``out``, which must not exist yet: ``rejected`` (runs with unusable
    settings, before any counting), ``quarantine`` (malformed lines), ``counts`` and ``stats`` (by bin
    set and sample). Returns the counts; a run without a single usable record has zeros.
    """
    t = Tables(spark, base)
    out = out or fresh_work_path(spark, "run_folders") + "/tables"
    checked = rd.validate_run_configs(t.run_folders)
    checked.where(~F.col("ok")).select("sample_id", "reason").write.parquet(f"{out}/rejected")
    runs = cut_lineage(checked.where("ok").join(t.run_folders.select("sample_id", "run_start"), "sample_id"))
    lines = t.folder_lines.join(runs.select("sample_id"), "sample_id", "left_semi")
    parsed = cut_lineage(parsed_lines(lines.where(F.col("kind").isin("reads", "hg19"))))
    parsed.where(F.col("reason").isNotNull()).select("sample_id", "time_slice", "kind", "line", "reason").write.parquet(f"{out}/quarantine")
    good = parsed.where(F.col("reason").isNull()).join(runs.select("sample_id", "run_start", "window_start_min", "window_end_min"), "sample_id")
    minutes = (F.col("start_time").cast("double") - F.col("run_start").cast("double")) / 60
    inside = good.where((F.col("kind") == "reads") & (minutes >= F.col("window_start_min")) & (minutes < F.col("window_end_min")))
    aligned = good.where(F.col("kind") == "hg19")
    columns = ["sample_id", "qname", "flag", "rname", "pos", "mapq", "aln_score"]
    whole = aligned.where(F.col("window_start_min").isNull()).select(columns)
    part = aligned.where(F.col("window_start_min").isNotNull()).join(inside.select("sample_id", "qname"), ["sample_id", "qname"], "left_semi")
    # An unmapped record for every run, which is never counted, keeps runs without records in the tables.
    marks = runs.select("sample_id", F.lit("").alias("qname"), F.lit(4).alias("flag"), F.lit("*").alias("rname"), F.lit(0).cast("long").alias("pos"), F.lit(0).alias("mapq"), F.lit(None).cast("int").alias("aln_score"))
    records = cut_lineage(whole.unionByName(part.select(columns)).unionByName(marks))
    pairs = lines.where(F.col("kind") == "pairs").select("sample_id", "time_slice", F.col("line").alias("pair_line"))
    tables = []
    for bin_set in ("5k", "50k"):
        grid = cut_lineage(al.bin_count_grid(records, pairs, t.genome_bins, bin_set))
        counts = al.counts_from_grid(grid, t.genome_bins, bin_set).select("sample_id", F.lit(bin_set).alias("bin_set"), "bin_id", "bincount", "ratio")
        counts.hint("rebalance", "sample_id").write.mode("append").partitionBy("bin_set", "sample_id").parquet(f"{out}/counts")
        al.stats_from_grid(grid, t.genome_bins, bin_set).write.parquet(f"{out}/stats/bin_set={bin_set}")
        tables.append(counts)
    return read_by_sample(spark, f"{out}/counts", tables[0]).select("sample_id", "bin_set", "bin_id", "bincount", "ratio")


def follow_run_folders(
    spark: SparkSession, folder: str, run_folders: DataFrame, genome_bins: DataFrame, root: str, bin_set: str = "5k", live: bool = False, files_at_once: int | None = None
):
    """Count the part files under ``folder`` as they arrive; ``counts_so_far`` gives the counts.

    A part file must appear whole and lie at ``<run>/<kind>/part<slice>.<ending>``. Every batch parses its own lines once
    and writes partials under ``root``: records by read and bin, reads inside the run's minute window,
    duplex pairs, and malformed lines (``quarantine``). A restart goes on after the last complete batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    reader = reader.option("maxFilesPerTrigger", files_at_once) if files_at_once else reader
    part = lambda i: F.regexp_extract("_metadata.file_path", PART_PATH, i)
    lines = reader.text(folder).select(part(1).alias("sample_id"), part(2).alias("kind"), part(3).try_cast("int").alias("time_slice"), F.col("value").alias("line"))
    parsed = parsed_lines(lines.where(F.col("kind").isin("reads", "hg19", "pairs")))
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))  # a pair line is no SAM line
    runs = cut_lineage(rd.validate_run_configs(run_folders).where("ok").join(run_folders.select("sample_id", "run_start"), "sample_id"))
    count = lv.bin_partial(lambda: genome_bins, bin_set)

    def counted(batch: DataFrame) -> DataFrame:
        usable = F.col("reason").isNull() & (F.col("kind") == "hg19")
        return count(batch.withColumn("mapq", F.when(usable, F.col("mapq"))))  # without a quality no record counts

    def keep_others(batch: DataFrame, batch_id: int) -> None:
        begun = batch.where(F.col("reason").isNull() & (F.col("kind") == "reads")).join(runs.select("sample_id", "run_start", "window_start_min", "window_end_min"), "sample_id")
        minutes = (F.col("start_time").cast("double") - F.col("run_start").cast("double")) / 60
        inside = begun.where((minutes >= F.col("window_start_min")) & (minutes < F.col("window_end_min"))).select("sample_id", "qname").distinct()
        pairs = batch.where(F.col("kind") == "pairs").select("sample_id", "time_slice", F.col("line").alias("pair_line"))
        bad = batch.where(F.col("reason").isNotNull() & (F.col("kind") != "pairs")).select("sample_id", "time_slice", "kind", "line", "reason")
        for name, rows in (("inside", inside), ("duplex", lv.duplex_partial(pairs)), ("quarantine", bad)):
            rows.write.mode("overwrite").parquet(f"{lv.LiveSink.under(root, name).path}/batch_id={batch_id}")

    return lv.run_stream(parsed, counted, lv.LiveSink.under(root, "bins"), live=live, after_batch=keep_others, merge=lv.summed, stateful=True)


def counts_so_far(spark: SparkSession, root: str, run_folders: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """Bin counts of every usable run from the part files that ``follow_run_folders`` has seen; zeros for a run without any.

    Pair lines and read times count for all records of their run, whichever came first.
    """
    seen = lambda name, schema: lv.read_partials(spark, lv.LiveSink.under(root, name), schema)
    runs = cut_lineage(rd.validate_run_configs(run_folders).where("ok").select("sample_id", "window_start_min"))
    records = seen("bins", lv.BIN_PARTIAL).where(F.col("qname").isNotNull())
    whole = records.join(runs.where("window_start_min is null"), "sample_id", "left_semi")
    part = records.join(runs.where("window_start_min is not null"), "sample_id", "left_semi")
    part = part.join(seen("inside", INSIDE_PARTIAL), ["sample_id", "qname"], "left_semi")
    marks = runs.select(*(F.col(f.name) if f.name == "sample_id" else F.lit(0 if f.name == "n" else None).cast(f.dataType).alias(f.name) for f in lv.BIN_PARTIAL))
    excluded = lv.exclusion_list_from(seen("duplex", lv.DUPLEX_PARTIAL))
    return lv.bin_counts_from(whole.unionByName(part).unionByName(marks), excluded, genome_bins, bin_set)
