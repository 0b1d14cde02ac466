"""Jobs that load text files: each takes the files' folder and returns typed rows.

Lines that can't be used are written, with a reason, below ``out_dir``, or below a
fresh folder in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.operators.ordering import number_rows
from genoframe.session import run_dir
from genoframe.sinks.named import write_named_text
from genoframe.sources import text as T
from genoframe.sources.records import Parsed

PAIRS_PER_CHUNK = 1000


def _kept(spark: SparkSession, parsed: Parsed, job: str, out_dir: str | None) -> DataFrame:
    """Store the quarantine and return the valid rows."""
    parsed.quarantine.write.mode("errorifexists").parquet(f"{out_dir or run_dir(spark, job)}/quarantine")
    return parsed.rows


def load_fastq_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed reads of a folder of FASTQ files."""
    return _kept(spark, T.load_fastq(spark, path), "load_fastq_files", out_dir)


def load_sam_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Mapped alignments on chr1..chrY of a folder of SAM files, with their contig index."""
    rows = _kept(spark, T.load_sam(spark, path), "load_sam_files", out_dir)
    kept = rows.where((F.col("flag").bitwiseAND(4) == 0) & F.col("contig_idx").between(1, 24))
    return kept.select(
        "chunk", "qname", "flag", "contig", "contig_idx", "start", "mapq", "cigar", "mate_contig", "mate_start", "tlen", "seq", "qual", "tags"
    )


def load_bed_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """1-based closed intervals of a BED file or a folder of them."""
    return _kept(spark, T.load_bed(spark, path), "load_bed_files", out_dir)


def load_vcf_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed calls of a folder of VCF files."""
    return _kept(spark, T.load_vcf(spark, path), "load_vcf_files", out_dir)


def load_reference_files(spark: SparkSession, fasta: str, dictionary: str, out_dir: str | None = None) -> DataFrame:
    """Indexed tiles of a reference genome."""
    contigs = _kept(spark, T.load_dictionary(spark, dictionary), "load_reference_files", out_dir)
    return T.load_reference(spark, fasta, contigs)


def chunk_fastq_pairs(
    spark: SparkSession, first: str, second: str, pairs_per_chunk: int = PAIRS_PER_CHUNK, out_dir: str | None = None
) -> DataFrame:
    """Cut a sample's two mate files into gzipped chunks of equal size with interleaved mates.

    The n-th records of both files are a pair. Pairs with a malformed or missing record, or
    with different names, go to quarantine whole. Returns the records as written, into
    ``chunk0.fq.gz``, ``chunk1.fq.gz`` and so on below ``<out>/chunks``.
    """
    out = out_dir or run_dir(spark, "chunk_fastq_pairs")
    sides = []
    for side, path in enumerate((first, second)):
        parsed = T.load_fastq(spark, path, raw_names=True)
        records = parsed.rows.withColumn("valid", F.lit(True)).unionByName(parsed.quarantine.drop("reason").withColumn("valid", F.lit(False)))
        sides.append(records.select("rec_no", *[F.col(c).alias(f"{c}_{side}") for c in ("qname", "name", "seq", "qual", "valid")]))
    pairs = sides[0].join(sides[1], "rec_no", "full")
    good = F.coalesce(F.col("valid_0") & F.col("valid_1") & (F.col("qname_0") == F.col("qname_1")), F.lit(False))
    pairs.where(~good).write.mode("errorifexists").parquet(f"{out}/quarantine")
    columns = [f"{c}_{side}" for side in (0, 1) for c in ("name", "seq", "qual")]
    numbered = number_rows(pairs.where(good).select("rec_no", *columns), [F.col("rec_no")], name="pair").withColumn("pair", F.col("pair") - 1)
    mates = F.array(*[F.struct(F.lit(side).alias("side"), *[F.col(f"{c}_{side}").alias(c) for c in ("name", "seq", "qual")]) for side in (0, 1)])
    records = numbered.select("pair", F.inline(mates)).select(
        F.concat(F.lit("chunk"), F.expr(f"pair div {pairs_per_chunk}").cast("string"), F.lit(".fq.gz")).alias("chunk"),
        (F.col("pair") % pairs_per_chunk * 2 + F.col("side")).alias("rec_no"), "name", "seq", "qual",
    )
    value = F.concat_ws("\n", F.concat(F.lit("@"), "name"), "seq", F.lit("+"), "qual")
    write_named_text(records.select(F.col("chunk").alias("file"), "rec_no", value.alias("value")), f"{out}/chunks", ["rec_no"])
    return records
