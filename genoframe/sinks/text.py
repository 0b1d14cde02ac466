"""Text sinks: BED, interval lists, VCF and SAM.

Ordered text output is written from range-partitioned, sorted data: part
files are ordered by name, so reading them in name order gives the file in
order. A single VCF, and the VCF of a region, is sorted by the one task that
writes it, which spills to disk. That suits call sets, whose size follows the
genome, not the reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.sinks.named import write_named_text


def bed_lines(intervals: DataFrame) -> DataFrame:
    """1-based closed intervals as BED: 0-based start, exclusive end."""
    out = intervals.select(
        "contig",
        (F.col("start") - 1).alias("bed_start"),
        F.col("end").alias("bed_end"),
    )
    return out.withColumn(
        "line",
        F.concat_ws("\t", "contig", F.col("bed_start").cast("string"), F.col("bed_end").cast("string")),
    )


def interval_list_lines(intervals: DataFrame) -> DataFrame:
    """1-based closed intervals as ``contig:start-end`` lines."""
    return intervals.select(
        F.concat(
            F.col("contig"), F.lit(":"), F.col("start").cast("string"), F.lit("-"), F.col("end").cast("string")
        ).alias("line")
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the ``line`` column as text, without a header."""
    out = lines.select(F.col("line").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_bed(intervals: DataFrame, path: str) -> DataFrame:
    """Write three-column BED text; returns the written rows."""
    lines = bed_lines(intervals)
    ordered = lines.orderBy("contig", "bed_start", "bed_end")
    write_lines(ordered, path)
    return lines


def write_interval_list(intervals: DataFrame, path: str) -> DataFrame:
    """Write ``contig:start-end`` lines; returns the written rows."""
    ordered = intervals.orderBy("contig", "start", "end")
    write_lines(interval_list_lines(ordered), path)
    return interval_list_lines(intervals)


def vcf_record_line(calls: DataFrame) -> F.Column:
    """A VCF data line from call columns; missing values become ``.``."""

    def dot(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("."))

    fixed = F.concat_ws(
        "\t",
        F.col("contig"),
        F.col("pos").cast("string"),
        dot("id"),
        F.col("ref"),
        F.col("alt"),
        dot("qual"),
        dot("filter"),
        dot("info"),
    )
    has_sample = "format" in calls.columns and "sample" in calls.columns
    if not has_sample:
        return fixed
    return F.when(
        F.col("format").isNotNull(),
        F.concat_ws("\t", fixed, F.col("format"), F.coalesce(F.col("sample"), F.lit("."))),
    ).otherwise(fixed)


def vcf_header(contigs: DataFrame, sample: str = "SAMPLE1") -> DataFrame:
    """Header lines as (``_hdr`` order, ``value``): format, contigs, column line."""
    spark = contigs.sparkSession
    first = spark.createDataFrame([(0, "##fileformat=VCFv4.2")], "_hdr long, value string")
    contig_lines = contigs.select(
        (F.col("contig_idx").cast("long") + 1).alias("_hdr"),
        F.concat(
            F.lit("##contig=<ID="), F.col("contig"), F.lit(",length="), F.col("length").cast("string"), F.lit(">")
        ).alias("value"),
    )
    columns = "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", sample])
    last = spark.createDataFrame([(1 << 40, columns)], "_hdr long, value string")
    return first.unionByName(contig_lines).unionByName(last)


def write_vcf(
    numbered_calls: DataFrame,
    contigs: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = True,
    line_no: str = "line_no",
) -> None:
    """Write calls in ``line_no`` order, with the header lines first."""
    body = numbered_calls.select(
        F.lit(1).alias("_part"), F.col(line_no).cast("long").alias("_idx"), vcf_record_line(numbered_calls).alias("value")
    )
    lines = body
    if header:
        head = vcf_header(contigs).select(F.lit(0).alias("_part"), F.col("_hdr").alias("_idx"), "value")
        lines = head.unionByName(body)
    ordered = lines.repartition(1).sortWithinPartitions("_part", "_idx") if single_file else lines.orderBy("_part", "_idx")
    ordered.select("value").write.mode("errorifexists").text(path)


def write_region_vcfs(
    numbered_calls: DataFrame,
    contigs: DataFrame,
    path: str,
    n_regions: int,
    line_no: str = "line_no",
) -> None:
    """Write one VCF per region (``region=<n>/`` folders), header lines first in each.

    Every region ``1..n_regions`` gets a file, with only its header when it has
    no calls.
    """
    body = numbered_calls.select(
        "region",
        F.lit(1).alias("_part"),
        F.col(line_no).cast("long").alias("_idx"),
        vcf_record_line(numbered_calls).alias("value"),
    )
    head = vcf_header(contigs).select(
        F.explode(F.sequence(F.lit(1), F.lit(n_regions))).alias("region"),
        F.lit(0).alias("_part"),
        F.col("_hdr").alias("_idx"),
        "value",
    )
    lines = head.unionByName(body)
    ordered = lines.repartition(n_regions, "region").sortWithinPartitions("region", "_part", "_idx")
    ordered.select("region", "value").write.mode("errorifexists").partitionBy("region").text(path)


def sam_record_line() -> F.Column:
    """A SAM line from alignment columns: missing text becomes ``*``, missing numbers 0."""

    def star(c: str) -> F.Column:
        return F.when(F.coalesce(F.col(c), F.lit("")) == "", "*").otherwise(F.col(c))

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("string")

    return F.concat_ws(
        "\t", star("qname"), zero("flag"), star("contig"), zero("start"), zero("mapq"), star("cigar"),
        star("mate_contig"), zero("mate_start"), zero("tlen"), star("seq"), star("qual"), F.nullif("tags", F.lit("")),
    )


def sam_header(contigs: DataFrame) -> DataFrame:
    """Header lines as (``line_no`` from below 1, ``line``): the format, then a line for each contig."""
    n = contigs.agg(F.max("contig_idx")).first()[0] or 0
    first = contigs.sparkSession.createDataFrame([(-n - 2, "@HD\tVN:1.6\tSO:coordinate")], "line_no long, line string")
    lines = F.concat(F.lit("@SQ\tSN:"), F.col("contig"), F.lit("\tLN:"), F.col("length").cast("string"))
    return first.union(contigs.select((F.col("contig_idx") - n).cast("long").alias("line_no"), lines.alias("line")))


def write_region_sams(numbered_lines: DataFrame, contigs: DataFrame, path: str, n_regions: int) -> None:
    """Write ``line`` in ``line_no`` order into ``region<n>.sam`` for every region ``1..n_regions``, header first."""
    regions = F.explode(F.sequence(F.lit(1), F.lit(n_regions))).alias("region")
    lines = sam_header(contigs).select(regions, "line_no", "line").union(numbered_lines.select("region", "line_no", "line"))
    file = F.concat(F.lit("region"), F.col("region").cast("string"), F.lit(".sam"))
    write_named_text(lines.select(file.alias("file"), "line_no", F.col("line").alias("value")), path, ["line_no"])
