"""Interval operators on the (contig, position) axis.

All intervals are 1-based and closed. Spark has no interval join, so overlap
joins here bin the axis into fixed windows of ``bin_size`` bases and join on
(contig, bin) with an overlap predicate. Island merging is associative, so it
is done in three levels that each bound the rows a single task sees:

1. collapse rows sharing (contig, start) in a partial aggregate, so any pile
   of copies or duplicates at one position becomes one row before a shuffle;
2. merge within (contig, bin) windows, which hold at most ``bin_size`` rows;
3. merge the per-bin islands per contig.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.session import bounded_broadcast

DEFAULT_BIN = 1 << 14
# Rows longer than a bin are binned apart, in bins so many times as wide; those
# longer than even that share one bin a contig.
WIDER = 1 << 8


def _bin(pos: Column, bin_size: int) -> Column:
    return F.floor(pos / F.lit(bin_size)).cast("long")


def _merge_level(df: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """One pass of window merging inside ``keys``; starts must be unique there."""
    w = Window.partitionBy(*keys).orderBy("start")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col("start") > prev_end + gap), 1).otherwise(0)
    marked = df.withColumn("_opens", opens)
    labelled = marked.withColumn(
        "_island", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return labelled.groupBy(*keys, "_island").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n").alias("n"),
    ).drop("_island")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str] = ("contig",),
    gap: int = 0,
    weight: str | None = None,
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Merge intervals into islands.

    Ordered by start then end within ``keys``, a row joins the current island
    when ``start <= highest end so far + gap``; otherwise it opens a new one.
    ``gap = -1`` gives the strict rule ``start < highest end so far``. Each
    island reports its first start, highest end and ``n``, the number of rows
    (or the sum of ``weight``) it absorbed.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    collapsed = df.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.sum(w).cast("long").alias("n")
    )
    binned = collapsed.withColumn("_bin", _bin(F.col("start"), bin_size))
    per_bin = _merge_level(binned, keys + ["_bin"], gap).drop("_bin")
    return _merge_level(per_bin, keys, gap)


def covered_intervals(kept: DataFrame, gap: int = 51, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Islands of reads: contig, start, end and the reads each holds.

    Reads without an end (no CIGAR) take no part. Every read with an end lies
    in exactly one island, and islands on a contig are disjoint.
    """
    reads = kept.where(F.col("end").isNotNull() & F.col("start").isNotNull()).select("contig", "start", "end")
    merged = merge_intervals(reads, ["contig"], gap=gap, bin_size=bin_size)
    return merged.select("contig", "start", "end", F.col("n").alias("n_reads"))


def merge_padded_intervals(
    intervals: DataFrame, pad: int = 10, bin_size: int = DEFAULT_BIN
) -> DataFrame:
    """Pad the left side only, then merge overlaps, matching contigs case-insensitively.

    The padded start is ``max(start - pad, 1)``; the end stays. An interval
    merges when its padded start is strictly below the highest end so far, so
    touching intervals stay apart and may share a base.
    """
    padded = intervals.select(
        F.lower("contig").alias("contig"),
        F.greatest(F.col("start") - pad, F.lit(1)).alias("start"),
        F.col("end"),
    )
    merged = merge_intervals(padded, ["contig"], gap=-1, bin_size=bin_size)
    return merged.select("contig", "start", "end")


def explode_bins(df: DataFrame, bin_size: int) -> DataFrame:
    """One row per bin an interval touches."""
    first = _bin(F.col("start"), bin_size)
    last = _bin(F.greatest(F.col("end"), F.col("start")), bin_size)
    return df.withColumn("_bin", F.explode(F.sequence(first, last)))


def intersect_intervals(a: DataFrame, b: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """The shared part of every overlapping (a, b) pair on the same contig.

    Both sides are exploded over the bins they touch; a pair is kept only in
    the bin holding the larger start, so each pair appears once and real
    repeats are not removed.
    """
    left = explode_bins(a.select("contig", "start", "end"), bin_size).alias("a")
    right = explode_bins(b.select("contig", "start", "end"), bin_size).alias("b")
    lo = F.greatest(F.col("a.start"), F.col("b.start"))
    hi = F.least(F.col("a.end"), F.col("b.end"))
    cond = (
        (F.col("a.contig") == F.col("b.contig"))
        & (F.col("a._bin") == F.col("b._bin"))
        & (lo <= hi)
        & (F.col("a._bin") == _bin(lo, bin_size))
    )
    return left.join(right, cond, "inner").select(
        F.col("a.contig").alias("contig"), lo.alias("start"), hi.alias("end")
    )


def overlapping(
    reads: DataFrame,
    targets: DataFrame,
    how: str = "left_semi",
    bin_size: int = DEFAULT_BIN,
    span: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join rows to the targets they share at least one base with.

    Each read is placed in the single bin of its start, at the level of bins at
    least as wide as the read is long; targets are spread over the bins of every
    level in which such reads can start. So a few long reads don't multiply the
    targets. ``span``, if the caller knows it, is the longest read, and levels
    beyond it are left out. A read meets every target it overlaps exactly once,
    so a ``left_semi`` join returns each read once and an ``inner`` join returns
    each (read, target) pair once, with the target as ``_t_start`` and ``_t_end``
    (and the ``carry`` columns of the target, prefixed ``_t_``). Small target
    tables are broadcast, which leaves the read side unshuffled; larger ones fall
    back to a shuffled join.
    """
    widths = [bin_size, bin_size * WIDER, None]
    if span is not None:
        widths = widths[: 1 + sum(span > width for width in widths[:2])]

    def bins(level: int) -> Column:
        width = widths[level]
        if width is None:
            places = F.array(F.lit(0).cast("long"))
        else:
            lead = width if span is None else min(width, max(span, 1))
            places = F.sequence(_bin(F.col("start") - lead, width), _bin(F.greatest("start", "end"), width))
        return F.transform(places, lambda b: F.struct(F.lit(level).alias("_level"), b.alias("_bin")))

    t = targets.select(
        F.col("contig").alias("_t_contig"), F.col("start").alias("_t_start"), F.col("end").alias("_t_end"),
        *[F.col(c).alias(f"_t_{c}") for c in carry], F.inline(F.concat(*map(bins, range(len(widths))))),
    )
    t = bounded_broadcast(t)
    length = F.col("end") - F.col("start") + 1
    level, place = F.lit(len(widths) - 1), F.lit(0).cast("long") if widths[-1] is None else _bin(F.col("start"), widths[-1])
    for i in reversed(range(len(widths) - 1)):
        level = F.when(length <= widths[i], i).otherwise(level)
        place = F.when(length <= widths[i], _bin(F.col("start"), widths[i])).otherwise(place)
    r = reads.withColumns({"_r_level": level, "_r_bin": place})
    cond = (
        (r["contig"] == t["_t_contig"])
        & (r["_r_level"] == t["_level"])
        & (r["_r_bin"] == t["_bin"])
        & (r["start"] <= t["_t_end"])
        & (t["_t_start"] <= r["end"])
    )
    return r.join(t, cond, how).drop("_r_level", "_r_bin", "_t_contig", "_level", "_bin")


def restrict_to_intervals(
    reads: DataFrame, targets: DataFrame, bin_size: int = DEFAULT_BIN, span: int | None = None
) -> DataFrame:
    """Rows that share at least one base with some target, each once.

    Rows repeated in the input stay repeated; rows without an end are dropped.
    """
    r = reads.where(F.col("end").isNotNull() & F.col("start").isNotNull())
    return overlapping(r, targets, "left_semi", bin_size=bin_size, span=span)


def target_depth(
    counted: DataFrame, targets: DataFrame, bin_size: int = DEFAULT_BIN
) -> DataFrame:
    """Per distinct target, the number of rows sharing at least one base with it.

    Rows are first collapsed to (contig, start, end) with a count, so piles of
    reads at one position cost one row in the overlap join.
    """
    r = counted.where(F.col("end").isNotNull() & F.col("start").isNotNull())
    positions = r.groupBy("contig", "start", "end").agg(F.count(F.lit(1)).alias("_n"))
    distinct_targets = targets.select("contig", "start", "end").distinct()
    pairs = overlapping(positions, distinct_targets, "inner", bin_size=bin_size)
    depth = pairs.groupBy(
        F.col("contig").alias("_dc"), F.col("_t_start").alias("_ds"), F.col("_t_end").alias("_de")
    ).agg(F.sum("_n").alias("_depth"))
    cond = (
        (distinct_targets["contig"] == depth["_dc"])
        & (distinct_targets["start"] == depth["_ds"])
        & (distinct_targets["end"] == depth["_de"])
    )
    return distinct_targets.join(depth, cond, "left").select(
        "contig", "start", "end", F.coalesce("_depth", F.lit(0)).cast("long").alias("n_reads")
    )


def on_target_fraction(kept: DataFrame, targets: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Per chunk: kept rows, those touching a target, and their share."""
    positions = kept.groupBy("chunk", "contig", "start", "end").agg(F.count(F.lit(1)).alias("_n"))
    with_end = positions.where(F.col("end").isNotNull() & F.col("start").isNotNull())
    hit = overlapping(with_end, targets, "left_semi", bin_size=bin_size)
    totals = positions.groupBy("chunk").agg(F.sum("_n").alias("n_kept"))
    on = hit.groupBy("chunk").agg(F.sum("_n").alias("n_on_target"))
    out = totals.join(on, "chunk", "left").select(
        "chunk",
        F.col("n_kept").cast("long").alias("n_kept"),
        F.coalesce("n_on_target", F.lit(0)).cast("long").alias("n_on_target"),
    )
    return out.withColumn("fraction", F.col("n_on_target") / F.col("n_kept"))


def interval_summary(intervals: DataFrame, by: Sequence[str] = ("contig",)) -> DataFrame:
    """Per group: count, the first interval's start and the last one's end.

    Intervals are ordered by start, then end, so ``last_end`` is the end of
    the interval with the largest (start, end), which need not be the largest
    end.
    """
    last = F.max(F.struct("start", "end"))
    return intervals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.min("start").alias("first_start"),
        last["end"].alias("last_end"),
    )
