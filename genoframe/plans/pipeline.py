"""The read-to-call flow as DataFrame functions.

``prepare_alignments`` takes kept alignment rows through quality-encoding
repair, cleaning, duplicate marking and read-group stamping. The calling
intervals are the covered islands intersected with the capture targets.
``alignments_to_variants`` then restricts reads to those intervals, realigns
around candidate indels, learns and applies base-quality recalibration, piles
up the evidence and genotypes it.

Lineage is cut, with reliable checkpoints in the shared folder, after the
steps whose output is read many times: duplicate marking, realignment and
recalibration.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.alignment import alignment_end
from genoframe.operators import alignments as A
from genoframe.operators import calling as C
from genoframe.operators import duplicates as D
from genoframe.operators import intervals as I
from genoframe.operators import observations as O
from genoframe.operators import quality as Q
from genoframe.operators import realign as RA
from genoframe.operators import recalibration as RC
from genoframe.operators import variants as V
from genoframe.session import cut_lineage, run_dir

# Confidence thresholds for emitting and for passing a call.
EMIT_CONF = 30.0
CALL_CONF = 30.0


class Prepared(NamedTuple):
    reads: DataFrame
    quarantine: DataFrame


def prepare_alignments(kept: DataFrame, contigs: DataFrame, checkpoint: bool = True) -> Prepared:
    """Repair Phred+64 chunks, clip to contig ends, mark duplicates, stamp the read group.

    Duplicates are marked over the whole table, before any restriction, so
    mates are never separated.
    """
    enc = Q.detect_quality_encoding(kept, ["chunk"])
    norm = Q.normalize_qualities(kept, enc, ["chunk"])
    cleaned = A.clean_alignments(norm.rows, contigs)
    marked = D.mark_duplicates(cleaned)
    stamped = A.set_read_group(marked)
    if checkpoint:
        stamped = cut_lineage(stamped)
    return Prepared(stamped, norm.quarantine)


def calling_intervals(reads: DataFrame, targets: DataFrame) -> DataFrame:
    """Covered islands of the reads, intersected with the capture targets."""
    with_end = reads.withColumn("end", alignment_end("start", "cigar"))
    islands = I.covered_intervals(with_end)
    return I.intersect_intervals(targets, islands)


def restrict_reads(reads: DataFrame, intervals: DataFrame) -> DataFrame:
    with_end = reads.withColumn("end", alignment_end("start", "cigar"))
    return I.restrict_to_intervals(with_end, intervals).drop("end")


def masked_reference(tiles: DataFrame, intervals: DataFrame, inside: bool = True) -> DataFrame:
    """Masked tiles, stored so that the planner knows their size when it joins the reads to them."""
    masked = O.mask_tiles(tiles, intervals, inside)
    path = run_dir(tiles.sparkSession, "masked_reference")
    masked.write.parquet(path)
    return tiles.sparkSession.read.schema(masked.schema).parquet(path)


def observations_in(reads: DataFrame, tiles: DataFrame, intervals: DataFrame) -> DataFrame:
    """Tally of the evidence that the pileup counts at positions in some interval.

    Bases elsewhere are never formed, as the reference is masked before the
    reads meet it. Only the indels, few beside the bases, are joined to the intervals.
    """
    shown = masked_reference(tiles, intervals, inside=False)
    obs = O.base_observations(C.countable_reads(reads), tiles, shown=shown, tally=C.TALLY)
    points = obs.where("kind = 'indel'").withColumn("start", F.col("pos")).withColumn("end", F.col("pos"))
    indels = I.overlapping(points, intervals, "left_semi", span=1).drop("start", "end")
    return obs.where("kind = 'base'").unionByName(indels)


def learn_recalibration(reads: DataFrame, tiles: DataFrame, known: DataFrame) -> DataFrame:
    """Error table of the bases at positions that no known variant site covers."""
    sites = V.reference_span_rows(known.select("contig", "pos", "ref"))
    shown = masked_reference(tiles, sites)
    return RC.recalibration_table(O.base_observations(RC.usable_reads(reads), tiles, shown=shown, tally=RC.TALLY))


def recalibrate(reads: DataFrame, tiles: DataFrame, known: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Learn the error table from ``reads`` and rewrite their qualities with it."""
    table = learn_recalibration(reads, tiles, known)
    lookup = RC.recalibration_lookup(cut_lineage(table) if checkpoint else table)
    if checkpoint:
        lookup = cut_lineage(lookup)
    out = RC.apply_recalibration(reads, lookup)
    return cut_lineage(out) if checkpoint else out


def call_from_reads(reads: DataFrame, tiles: DataFrame, intervals: DataFrame) -> DataFrame:
    calls = C.call_variants(C.pileup(observations_in(reads, tiles, intervals)))
    return V.filter_calls(calls, emit_conf=EMIT_CONF, call_conf=CALL_CONF)


def alignments_to_variants(
    kept: DataFrame,
    contigs: DataFrame,
    tiles: DataFrame,
    targets: DataFrame,
    known: DataFrame,
    realign: bool = True,
    checkpoint: bool = True,
) -> DataFrame:
    """Confident small-variant calls from kept alignment rows.

    ``tiles`` are upper-cased reference tiles. Returns variant rows (contig,
    pos, id, ref, alt, qual, filter, info, format, sample).
    """
    prepared = prepare_alignments(kept, contigs, checkpoint=checkpoint).reads
    intervals = calling_intervals(prepared, targets)
    if checkpoint:
        intervals = cut_lineage(intervals)
    reads = restrict_reads(prepared, intervals)
    if realign:
        reads = RA.realign_indels(reads, tiles)
        if checkpoint:
            reads = cut_lineage(reads)
    reads = recalibrate(reads, tiles, known, checkpoint=checkpoint)
    return call_from_reads(reads, tiles, intervals)
