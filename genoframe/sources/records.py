"""Turn stored format rows into typed tables.

Each parser takes a DataFrame of raw rows (as the text readers in
:mod:`genoframe.sources.text` produce, or as stored) and returns a
:class:`Parsed` pair: the rows that are valid and a quarantine of the rows that
are not, with a ``reason`` column. Nothing is dropped silently.

All coordinates in the typed tables are 1-based and closed; only the BED
reader and writer convert.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.variants import genotype, key_map


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def read_bed(bed_rows: DataFrame) -> Parsed:
    """BED rows (0-based start, exclusive end) to 1-based closed intervals.

    Rows with ``end <= start`` (empty or inverted) or a missing bound are
    quarantined. Repeated and overlapping rows stay as they are.
    """
    valid = F.col("end") > F.col("start")
    good = bed_rows.where(valid).select(
        "contig",
        (F.col("start") + 1).alias("start"),
        F.col("end"),
        F.col("name"),
    )
    bad = bed_rows.where(~F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.lit("empty or inverted interval")
    )
    return Parsed(good, bad)


def read_contigs(dictionary: DataFrame) -> Parsed:
    """Keep dictionary entries with a positive length; quarantine the rest."""
    valid = F.col("length") > 0
    good = dictionary.where(valid).select("contig_idx", "contig", "length")
    bad = dictionary.where(~F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.lit("missing or non-positive length")
    )
    return Parsed(good, bad)


def read_fasta(tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """Reference tiles, upper-cased and keyed by contig index and position.

    Soft-masked (lowercase) bases become uppercase; ``N`` stays ``N``.
    ``contig_idx`` is null for a contig the dictionary lacks.
    """
    upper = tiles.select(
        "contig",
        "tile_start",
        F.upper("bases").alias("bases"),
    )
    return upper.join(contigs.select("contig", "contig_idx"), "contig", "left").select(
        "contig",
        "contig_idx",
        "tile_start",
        (F.col("tile_start") + F.length("bases") - 1).alias("tile_end"),
        "bases",
    )


def read_sam(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """SAM rows to typed alignments.

    ``mate_contig`` ``=`` becomes the row's own contig; ``tags`` becomes a map
    from tag name to ``TYPE:VALUE`` text (first occurrence wins, fields without
    ``:`` are skipped, null or empty tags give an empty map). Columns in ``keep``
    follow unchanged.
    """
    return records.select(
        "chunk",
        "qname",
        "flag",
        "contig",
        "start",
        "mapq",
        "cigar",
        F.when(F.col("mate_contig") == "=", F.col("contig"))
        .otherwise(F.col("mate_contig"))
        .alias("mate_contig"),
        "mate_start",
        "tlen",
        "seq",
        "qual",
        key_map(F.col("tags"), "\t", ":", keep_bare=False).alias("tags"),
        *keep,
    )


def read_vcf(calls: DataFrame) -> DataFrame:
    """VCF rows to typed calls with INFO as a map and the genotype split out."""
    return calls.select(
        "contig",
        "pos",
        "id",
        "ref",
        "alt",
        "qual",
        "filter",
        key_map(F.col("info"), ";", "=", keep_bare=True).alias("info"),
        genotype(F.col("sample")).alias("gt"),
    )


def read_fastq(records: DataFrame, keep: Sequence[str] = ()) -> Parsed:
    """FASTQ records to reads with pair name and mate number.

    ``qname`` is the header up to its first space without a final ``/1`` or
    ``/2``. ``mate`` is 0 for ``/1`` or a comment starting ``1:``, 1 for ``/2``
    or ``2:``, and otherwise follows interleaving: even record numbers are
    first mates. A record whose quality length differs from its bases, or whose
    bases are empty, is quarantined. Columns in ``keep`` follow unchanged.
    """
    token = F.substring_index(F.col("name"), " ", 1)
    has_comment = F.instr(F.col("name"), " ") > 0
    comment = F.when(has_comment, F.substr(F.col("name"), F.instr(F.col("name"), " ") + 1))
    slash1 = token.endswith("/1")
    slash2 = token.endswith("/2")
    qname = F.when(slash1 | slash2, F.substr(token, F.lit(1), F.length(token) - 2)).otherwise(token)
    mate = (
        F.when(slash1, 0)
        .when(slash2, 1)
        .when(comment.startswith("1:"), 0)
        .when(comment.startswith("2:"), 1)
        .otherwise((F.col("rec_no") % 2).cast("int"))
    )
    valid = (F.length("seq") > 0) & (F.length("qual") == F.length("seq"))
    typed = records.select(
        "chunk",
        "rec_no",
        qname.alias("qname"),
        mate.cast("int").alias("mate"),
        "seq",
        "qual",
        *keep,
    )
    flagged = typed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = flagged.where("_valid").drop("_valid")
    bad = flagged.where(~F.col("_valid")).drop("_valid").withColumn(
        "reason", F.lit("quality length differs from bases, or no bases")
    )
    return Parsed(good, bad)
