"""Typed loaders for the stored genomic tables.

A data folder holds one Parquet file (or folder) per table:

``contigs``        the sequence dictionary
``ref_tiles``      the reference genome cut into 1,024-base tiles
``exome_targets``  capture targets as BED rows (0-based, end exclusive)
``sam_records``    aligner output, one row per SAM record
``fastq_reads``    raw reads, one row per FASTQ record
``known_sites``    known variant sites, VCF rows
``curated_calls``  a trusted call set, VCF rows with one sample
``sample_calls``   a call set to score, VCF rows with one sample

Each loader selects only the columns a caller names, so Parquet column pruning
and predicate pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "contigs",
    "ref_tiles",
    "exome_targets",
    "sam_records",
    "fastq_reads",
    "known_sites",
    "curated_calls",
    "sample_calls",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "contigs", ["contig_idx", "contig", "length"])


def sam_records(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return load(spark, data_dir, "sam_records", columns)


def ref_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ref_tiles", ["contig", "tile_start", "bases"])


def exome_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "exome_targets", ["contig", "start", "end", "name"])


def fastq_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fastq_reads", ["chunk", "rec_no", "name", "seq", "qual"])


def known_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "known_sites")


def curated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "curated_calls")


def sample_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sample_calls")
